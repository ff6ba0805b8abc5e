"""Finds benchmark items inside documents.

An item is cut into windows of consecutive words; an item with fewer words is one window.
A document contains a window if all of the window's shingles occur in it, so the window's
rarest shingle is enough to find candidates (the prefix of a set join with full
containment). The place of that shingle in the window fixes where the window would begin
and end, and there all words are compared.

Shingles are ranked by how often they occur in all documents. Benchmarks of any size are
handled in blocks that fit in a task's memory. Null, empty and word-free texts contain
nothing and are contained in nothing. Items with equal ids count as one; an item without an
id marks words but isn't listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Bytes of benchmark text that are compared at a time.
BLOCK_BYTES = 4_000_000
# Keeps digits, lower-case letters and everything beyond ASCII; the rest separates words.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) \
    + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Windows:
    """The windows of some items, as numbers of words."""

    def __init__(self, items: list[tuple[object, bytes]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = sorted({str(name) for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.item_ids)}
        rows, lengths, owners = [], [], []
        for name, text in items:
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(len(own) - width, 0) + 1 if own else 0):
                part = own[at:at + width]
                rows.append(part + [0] * (width - len(part)))
                lengths.append(len(part))
                owners.append(-1 if name is None else number[str(name)])
        self.words = np.array(rows, np.int64).reshape(-1, width)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)

    def shingles(self, words: np.ndarray, size: int) -> np.ndarray:
        """Codes of the shingles that begin at each word; -1 where a word is unknown."""
        base = len(self.vocabulary) + 1
        code, known = np.zeros(len(words), np.int64), np.ones(len(words), bool)
        for i in range(SHINGLE_WORDS):
            word = np.zeros(len(words), np.int64)
            if i < size:
                word[:len(words) - i] = words[i:]
                known &= word > 0
            code = code * base + word
        return np.where(known, code, -1)

    def all_shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window's shingles: window, place in it, code."""
        parts = []
        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            flat = np.pad(self.words[own], ((0, 0), (0, SHINGLE_WORDS)))
            codes = self.shingles(flat.ravel(), size).reshape(flat.shape)
            row, place = np.nonzero(codes >= 0)
            parts.append((own[row], place, codes[row, place]))
        if not parts:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*parts))

    def number(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as numbers, 0 if no item has them, and each text's length.

        Texts are kept apart by zeros, which no window matches.
        """
        words = [words_of(text) for text in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = chain.from_iterable(own + [b""] for own in words)
        return np.fromiter(map(self.vocabulary.get, flat, repeat(0)), np.int64,
                           int(lengths.sum()) + len(words)), lengths


def text_blocks(batch: pa.Array, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The texts of a batch as UTF-8, in lists of about ``size`` bytes; null becomes empty."""
    block, held = [], 0
    for value in batch.cast(pa.binary()):
        block.append(value.as_py() or b"")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def shingle_counts(docs: DataFrame, windows, sizes: list[int]) -> dict[int, int]:
    """How often each shingle of the windows occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = windows.value
        wanted = np.unique(own.all_shingles()[2])
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                words, _ = own.number(texts)
                for size in sizes:
                    codes = own.shingles(words, size)
                    codes = codes[codes >= 0]
                    at = np.searchsorted(wanted, codes)
                    hit = at[wanted[np.minimum(at, len(wanted) - 1)] == codes]
                    total += np.bincount(hit, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen]), pa.array(total[seen])], ["code", "n"])

    counted = docs.select("text").mapInArrow(count, "code long, n long")
    return dict(counted.groupBy("code").agg(F.sum("n")).toPandas().itertuples(index=False))


class PrefixIndex:
    """Windows by their rarest shingle."""

    def __init__(self, windows: Windows, counts: dict[int, int]):
        self.windows = windows
        window, place, code = windows.all_shingles()
        often = np.array([counts.get(c, 0) for c in code.tolist()], np.int64)
        order = np.lexsort((place, often, window))
        first = order[np.flatnonzero(np.append(True, np.diff(window[order]) > 0))] if len(order) else order
        first = first[often[first] > 0]  # a window whose rarest shingle never occurs is nowhere
        first = first[np.argsort(code[first], kind="stable")]
        self.window, self.place, self.code = window[first], place[first], code[first]
        self.sizes = np.unique(np.minimum(windows.lengths[self.window], SHINGLE_WORDS)).tolist()

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in a row of numbered words: first word and window."""
        starts, found = [], []
        for size in self.sizes:
            codes = self.windows.shingles(words, size)
            at = np.flatnonzero(codes >= 0)
            low, high = (np.searchsorted(self.code, codes[at], side) for side in ("left", "right"))
            count = high - low
            entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            window = self.window[entry]
            begin = np.repeat(at, count) - self.place[entry]
            fits = (begin >= 0) & (begin + self.windows.lengths[window] <= len(words))
            begin, window = begin[fits], window[fits]
            for i in range(self.windows.words.shape[1]):
                wanted = self.windows.words[window, i]
                same = (wanted == 0) | (words[np.minimum(begin + i, len(words) - 1)] == wanted)
                begin, window = begin[same], window[same]
            starts.append(begin)
            found.append(window)
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(found)


MATCH = "struct<n_words: long, hits: array<int>, items: array<string>>"


def matcher(index) -> Column:
    """A function from a text column to its words in any window and the items found."""
    @F.arrow_udf(MATCH)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = index.value
        for batch in batches:
            rows = []
            for texts in text_blocks(batch):
                words, lengths = own.windows.number(texts)
                ends = np.cumsum(lengths + 1)
                starts = ends - lengths - 1
                begin, window = own.find(words)
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, begin, 1)
                np.add.at(inside, begin + own.windows.lengths[window], -1)
                hit = np.flatnonzero(np.cumsum(inside)[:-1])
                hits = np.split(hit, np.searchsorted(hit, ends[:-1]))
                text = np.searchsorted(ends, begin, "right")
                owner = own.windows.owners[window]
                items: dict[int, set[str]] = {}
                for t, item in set(zip(text.tolist(), owner.tolist())):
                    if item >= 0:
                        items.setdefault(t, set()).add(own.windows.item_ids[item])
                rows += [{"n_words": int(n), "hits": (h - s).tolist(), "items": sorted(items.get(i, ()))}
                         for i, (n, h, s) in enumerate(zip(lengths, hits, starts))]
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                                            ("items", pa.list_(pa.string()))]))

    return match


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (places of words in windows) and ``items`` (ids found).

    They replace columns of the same names.
    """
    context = docs.sparkSession.sparkContext
    named = items.select(F.col(item_id).alias("name"), F.col(item_text).cast("binary").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col(text).alias("text"))
    found = docs
    for block in range(blocks):
        rows = named.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = Windows([(r["name"], bytes(r["text"] or b"")) for r in rows], width)
        sizes = np.unique(np.minimum(windows.lengths, SHINGLE_WORDS)).tolist()
        counts = shingle_counts(texts, context.broadcast(windows), sizes) if sizes else {}
        index = context.broadcast(PrefixIndex(windows, counts))
        found = found.withColumn(f"_match_{block}", matcher(index)(F.col(text)))
    matches = [F.col(f"_match_{block}") for block in range(blocks)]
    return (found.withColumn("n_words", matches[0]["n_words"])
            .withColumn("hit_words", F.array_sort(F.array_distinct(F.concat(*[m["hits"] for m in matches]))))
            .withColumn("items", F.array_sort(F.array_distinct(F.concat(*[m["items"] for m in matches]))))
            .drop(*[f"_match_{block}" for block in range(blocks)]))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and of which items."""
    found = find_items(tables.read_documents(spark, folder), tables.read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        tables.sha256_of_list(F.col("items")).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))
