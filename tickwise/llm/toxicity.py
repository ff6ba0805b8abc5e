"""Toxicity by compression: which of two dictionaries shortens a text's words more?

One zstandard dictionary holds text that is typical of toxic documents, the other ordinary
text. The windows that are compressed are single words between marks. A word whose frame is
shorter with the toxic dictionary by enough bytes counts as a hit, and a document's score
follows from its share of hits. Both limits are calibrated on the labelled sample.

What is typical of toxic documents is found by counting word beginnings in labelled
documents. A use counts once per preceding word, so that copies of one document don't make
its words look typical. Null, empty and word-free texts score 0, as does every text if there
are no toxic labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.bpe import texts_in_blocks

# Labelled documents of each class that the dictionaries are made from.
SAMPLE = 3000
# Runs of letters; longer ones, as in scripts without spaces, are cut.
WINDOW = re.compile(r"[^\W\d_]{1,32}")
BEGIN, END = "<<", ">>"
SHARED_BYTES = OWN_BYTES = 8000
MEMO_WORDS = 300_000
# Largest difference in bytes that is told apart.
MOST = 8
# Level of compression. Lower ones miss the advantage of some words.
LEVEL = 19


def framed(words) -> bytes:
    return "".join(f"{BEGIN}{word}{END}" for word in words).encode()


class DictionaryPair:
    """Compresses words with the toxic and the ordinary dictionary."""

    def __init__(self, shared: bytes, toxic: bytes, ordinary: bytes):
        self.parts = shared, toxic, ordinary

    def open(self) -> None:
        shared, toxic, ordinary = self.parts
        # The last words of the dictionary also precede each word. The block is then long
        # enough to be compressed, and its cost beyond them is the same for both.
        self.carrier = shared[-60:]
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=100, dict_size=len(shared) + OWN_BYTES, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(compression_params=options, dict_data=zstandard.ZstdCompressionDict(
                own + shared, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for own in (toxic, ordinary))

    def advantage(self, word: str) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one, from 0 to ``MOST``."""
        window = self.carrier + framed([word])
        return min(max(len(self.ordinary(window)) - len(self.toxic(window)), 0), MOST)


def beginnings(word: str) -> list[str]:
    marked = f" {word} "
    return [marked[:size] for size in range(5, min(len(marked), 12) + 1)]


def word_uses(sample: DataFrame) -> DataFrame:
    """Per word: its distinct preceding words in toxic and in other documents."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,32})"), F.lit(1))
    paired = sample.select("label", words.alias("words")).select("label", F.explode(F.arrays_zip(
        F.col("words").alias("word"),
        F.concat(F.array(F.lit("")), F.col("words")).alias("before"))).alias("use"))
    uses = paired.select("label", "use.word", "use.before").filter("word is not null").distinct()
    return uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))


def train_dictionaries(uses: list[tuple[str, int, int]]) -> DictionaryPair | None:
    """The two dictionaries, from (word, toxic uses, other uses)."""
    toxic, other = Counter(), Counter()
    for word, n_toxic, n_other in uses:
        for part in beginnings(word):
            toxic[part] += n_toxic
            other[part] += n_other
    all_toxic, all_other = sum(u[1] for u in uses), sum(u[2] for u in uses)
    if not all_toxic or not all_other:
        return None
    typical = set()
    for part, seen in toxic.items():
        share = (seen + other[part]) / (all_toxic + all_other)
        surprise = (seen - all_toxic * share) / np.sqrt(all_toxic * share)
        if seen >= 8 and surprise > 5 and seen / all_toxic > 4 * other[part] / all_other:
            typical.add(part)

    def is_typical(word: str) -> bool:
        return not typical.isdisjoint(beginnings(word))

    telling = [w for w, n, _ in sorted(uses, key=lambda u: (u[1], u[0])) if n and is_typical(w)]
    usual = [w for w, _, n in sorted(uses, key=lambda u: (u[2], u[0])) if n and not is_typical(w)]
    if not telling:
        return None
    # The most frequent words come last: nearest to the text, they are cheapest to refer to.
    middle = -SHARED_BYTES // 4
    shared, rest = framed(usual[middle:])[-SHARED_BYTES:], framed(usual[-8000:middle])[-OWN_BYTES:]
    pair = DictionaryPair(shared, framed(telling)[-OWN_BYTES:], rest)
    pair.open()
    # Ordinary words that look toxic only because the ordinary dictionary lacks their parts join it.
    mistaken = [word for word in usual[-20_000:] if pair.advantage(word) >= 2]
    return DictionaryPair(*pair.parts[:2], (rest + framed(mistaken))[-OWN_BYTES:])


def count_advantages(parts: tuple, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """For each text of a batch: its words by advantage; place 0 counts all words."""
    compare, memo = DictionaryPair(*parts), {}
    compare.open()
    for batch in batches:
        rows = [np.zeros((0, MOST + 1), np.int64)]
        for texts in texts_in_blocks(batch):
            words = [WINDOW.findall(text.lower()) for text in texts]
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for word in set(chain.from_iterable(words)).difference(memo):
                memo[word] = compare.advantage(word)
            for own in words:
                found = np.bincount(np.fromiter(map(memo.__getitem__, own), np.int64, len(own)),
                                    minlength=MOST + 1)
                found[0] = len(own)
                rows.append(found[None])
        yield np.concatenate(rows)


def hit_share(counts: np.ndarray, least: int) -> np.ndarray:
    return counts[:, least:].sum(axis=1) / np.maximum(counts[:, 0], 1)


def calibrate(counts: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """The advantage that makes a hit and the share of hits at which a text is toxic.

    They minimise the sum of both classes' error rates; the share lies in the middle of the
    gap that they leave.
    """
    best = (3.0, 1, 1.0)
    for least in range(1, MOST + 1):
        share = hit_share(counts, least)
        order = np.argsort(share, kind="stable")
        share, toxic = share[order], labels[order] == 1
        missed = np.cumsum(toxic) / max(toxic.sum(), 1)
        alarms = 1 - np.cumsum(~toxic) / max((~toxic).sum(), 1)
        cuts = np.flatnonzero(share[1:] > share[:-1])
        if len(cuts):
            cut = cuts[np.argmin((missed + alarms)[cuts])]
            best = min(best, ((missed + alarms)[cut], least, (share[cut] + share[cut + 1]) / 2))
    return best[1], float(best[2])


class ToxicityModel:
    """Dictionaries and limits; ``score`` makes a column from a text column."""

    def __init__(self, spark: SparkSession, pair: DictionaryPair | None, least: int = 1, share: float = 1.0):
        self.parts = spark.sparkContext.broadcast(pair.parts) if pair else None
        self.least, self.share = least, share

    def score(self, text: Column) -> Column:
        """0 to 1; 0.5 at the calibrated share of hits."""
        if self.parts is None:
            return F.lit(0.0)
        parts, least, limit = self.parts, self.least, self.share

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for counts in count_advantages(parts.value, batches):
                share = hit_share(counts, least)
                yield pa.array(share ** 2 / (share ** 2 + limit ** 2))

        return scores(text)


def fit(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> ToxicityModel:
    """Trains on at most ``limit`` documents of each class in ``labels`` (doc_id, toxic)."""
    spark = docs.sparkSession
    sample = tables.labelled_sample(docs, labels, "toxic", limit)
    pair = train_dictionaries([tuple(r) for r in word_uses(sample).collect()])
    if pair is None:
        return ToxicityModel(spark, None)
    parts = spark.sparkContext.broadcast(pair.parts)

    @F.arrow_udf("array<int>")
    def advantages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for counts in count_advantages(parts.value, batches):
            yield pa.array(list(counts), pa.list_(pa.int32()))

    counted = sample.select("label", advantages("text").alias("counts")).toPandas()
    return ToxicityModel(spark, pair, *calibrate(np.stack(counted["counts"]), counted["label"].to_numpy()))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one document in five is held out of training."""
    docs = tables.read_documents(spark, folder)
    labels = tables.read(spark, folder, "labels")
    held_out = tables.fold(F.col("doc_id"), 5) == 0
    model = fit(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
