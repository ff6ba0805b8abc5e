"""Text quality from word vectors and a small network.

Word vectors come from random indexing over all documents: each token has a fixed sparse
random vector, and a token's meaning is the sum of the vectors of its neighbours. Tokens
are hashed, so the table of vectors has one size whatever the corpus. A document's vector
is the mean over its tokens. A two-layer network turns it into a probability; its
temperature is fitted on labelled documents that training did not see.

Null and empty texts have the zero vector and get the score that the network gives to it. Without
labels of both classes every score is 0.5. Equal texts score equally; repeated rows weigh in the word
vectors as often as they occur.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.bpe import texts_in_blocks

# Labelled documents of each class that the network is trained on.
SAMPLE = 3000
TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS, SIZE = 8192, 64
# Bucket 0 stands for a token that repeats the one before it.
REPEATED = 0
# The table of vectors is added up in so many pieces.
PIECES = 32
MEMO_WORDS = 300_000
HIDDEN, STEPS, RATE = 32, 400, 0.01


def tokens_of(batches: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashed tokens of some texts in a row, and the number of tokens of each text."""
    memo: dict[str, int] = {}
    for batch in batches:
        for texts in texts_in_blocks(batch):
            words = [TOKEN.findall(text) for text in texts]
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for word in set(chain.from_iterable(words)).difference(memo):
                memo[word] = 1 + zlib.crc32(word.encode()) % (BUCKETS - 1)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            tokens = np.fromiter(map(memo.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
            same = np.append(False, tokens[1:] == tokens[:-1])[:len(tokens)]
            starts = np.cumsum(lengths) - lengths
            same[starts[lengths > 0]] = False  # the first token of a text repeats nothing
            tokens[same] = REPEATED
            yield tokens, lengths


def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's sparse vector: two places and their signs."""
    rng = np.random.default_rng(0)
    return rng.integers(0, SIZE, (BUCKETS, 2)), rng.choice([-1.0, 1.0], (BUCKETS, 2))


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of neighbours' vectors for each bucket, over the texts of a task."""
    place, sign = random_index()
    total = np.zeros(BUCKETS * SIZE)
    for tokens, lengths in tokens_of(batch.column(0) for batch in batches):
        owner = np.repeat(np.arange(len(lengths)), lengths)
        left = np.flatnonzero(owner[1:] == owner[:-1])
        for own, other in ((tokens[left], tokens[left + 1]), (tokens[left + 1], tokens[left])):
            for i in (0, 1):
                total += np.bincount(own * SIZE + place[other, i], sign[other, i], BUCKETS * SIZE)
    yield as_pieces(dict(enumerate(total.reshape(PIECES, -1))))


def as_pieces(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
        ["piece", "sums"])


def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[piece] = total.get(piece, 0.0) + np.frombuffer(sums.as_buffer())
    if total:
        yield as_pieces(total)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 for each bucket, from all texts.

    The tables of all tasks are added in two steps, each task taking few pieces at a time.
    """
    schema = "piece int, sums binary"
    sums = docs.select("text").mapInArrow(context_sums, schema)
    sums = sums.repartition("piece", F.spark_partition_id() % 32).mapInArrow(add_pieces, schema)
    sums = sums.repartition("piece").mapInArrow(add_pieces, schema)
    table = np.zeros((PIECES, BUCKETS * SIZE // PIECES))
    for row in sums.toLocalIterator():
        table[row["piece"]] += np.frombuffer(bytes(row["sums"]))
    table = table.reshape(BUCKETS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(vectors: np.ndarray, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Per batch: the mean vector of each text."""
    for batch in batches:
        rows = [np.zeros((0, SIZE), np.float32)]
        for tokens, lengths in tokens_of([batch]):
            ends = np.cumsum(lengths)
            for end, length in zip(ends.tolist(), lengths.tolist()):
                own = np.bincount(tokens[end - length:end]) if length else np.zeros(1)
                used = np.flatnonzero(own)
                rows.append((own[used] @ vectors[used] / max(length, 1))[None].astype(np.float32))
        yield np.concatenate(rows)


class Network:
    """Two layers; the second gives the log-odds of good quality."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        held = rng.random(len(labels)) < 0.2
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.temperature = 1.0
        self.weights = [rng.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.train(inputs[~held], labels[~held])
        odds = self.log_odds(inputs[held])
        options = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(labels[held] == 1, -1, 1) * odds / t).mean() if held.any() else 0
                  for t in options]
        self.temperature = float(options[np.argmin(losses)])

    def train(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Full-batch Adam on the logistic loss with a small weight penalty."""
        x = (inputs - self.mean) / self.scale
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - labels) / len(labels)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2,
                      error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                self.weights[i] = self.weights[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(inputs) / self.temperature, -500, 500)))


class QualityModel:
    """Word vectors and network; ``score`` makes a column from a text column."""

    def __init__(self, docs: DataFrame, labels: DataFrame, limit: int = SAMPLE):
        """Vectors come from all ``docs``; at most ``limit`` documents of each class train the network."""
        context = docs.sparkSession.sparkContext
        self.vectors = vectors = context.broadcast(word_vectors(docs))

        @F.arrow_udf("array<float>")
        def pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in pooled(vectors.value, batches):
                yield pa.array(list(rows), pa.list_(pa.float32()))

        sample = tables.labelled_sample(docs, labels, "quality", limit)
        known = sample.select("label", pool("text").alias("vector")).toPandas()
        self.network = None
        if known["label"].nunique() == 2:
            inputs = np.stack(known["vector"]).astype(np.float64)
            self.network = context.broadcast(Network(inputs, known["label"].to_numpy()))

    def score(self, text: Column) -> Column:
        if self.network is None:
            return F.lit(0.5)
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in pooled(vectors.value, batches):
                yield pa.array(network.value.probability(rows.astype(np.float64)))

        return scores(text)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one document in three is held out of training."""
    docs = tables.read_documents(spark, folder)
    labels = tables.read(spark, folder, "labels")
    held_out = tables.fold(F.col("doc_id"), 3) == 1
    model = QualityModel(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
