"""Removes passages that occurred before, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also begins earlier, in a document
with a smaller id or further up in the same one.

Every string of that length is assigned to an anchor: the place inside it whose next ``ANCHOR``
bytes have the smallest hash. Equal strings have equal anchors, and neighbouring strings mostly
share theirs, so a text becomes a row of segments, one for each anchor. Segments with an anchor
that occurs once hold nothing repeated. Of equal segments all but the first go. What is left
are different segments around equal anchors, at the edges of repeated passages. Their suffixes
are sorted, forwards and backwards from the anchor: prefix hashes and a binary search give the
common length of any two, so a comparison takes logarithmic time, and the common lengths of
neighbours are verified byte by byte. Two strings are equal if they lie in the same run of the
forward order and in the same run of the backward order.

Rows with the same id, or without one, are documents of their own: they follow each other in the
order of a hash of their texts, and rows without an id come first. Null and empty texts have
nothing to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.session import checkpoint

LENGTH = 100
ANCHOR = 24
# Bytes of text that a task works on at a time. Longer texts are cut; the pieces overlap.
PIECE = 1_000_000
# Bytes of segments that are sorted at a time, if the segments of one anchor are not more.
EDGES = 2_000_000
WIDTH = np.uint64(32)


class PrefixHashes:
    """Polynomial hashes of all substrings of a row of bytes, in constant time each."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(rng.integers(1 << 62, 1 << 63)) | 1
        self.inverse = powers(pow(base, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(base, len(data)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        raw = (self.sums[start + length] - self.sums[start]) * self.inverse[start]
        raw = (raw ^ (raw >> WIDTH)) * np.uint64(0xD6E8FEB86659FD93)
        return raw ^ (raw >> WIDTH)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Parts of texts in lists of about ``PIECE`` bytes: document, first byte, bytes."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            data = text.as_py() or b""
            for start in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
                held.append((doc_id, start, data[start:start + PIECE + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= PIECE:
                    yield sorted(held)
                    held, size = [], 0
    if held:
        yield sorted(held)


def smallest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the first place of the smallest one."""
    low = np.uint64((1 << 24) - 1)
    packed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        packed = np.minimum(packed[:-step], packed[step:])
        span += step
    return (packed & low).astype(np.int64)


SEGMENTS = "anchor long, content long, doc_id long, start long, length int, inside int"


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all texts.

    A segment that repeats one of the same piece list is known to go. It comes out without a
    content and under a key of its own, so that copies never pile up under one anchor.
    """
    for part in pieces(batches):
        docs, firsts, texts = zip(*part)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(texts), np.uint8)
        hashes = PrefixHashes(data)
        anchors = hashes(np.arange(len(data) - ANCHOR + 1), ANCHOR)
        place = smallest_places(anchors, LENGTH - ANCHOR + 1)
        owner = np.repeat(np.arange(len(texts)), lengths)[:len(place)]
        whole = np.arange(len(place)) + LENGTH <= ends[owner]
        changes = (place[1:] != place[:-1]) | ~whole[1:] | ~whole[:-1]
        start = np.flatnonzero(whole & np.append(True, changes))
        length = np.flatnonzero(whole & np.append(changes, True)) - start + LENGTH
        anchor, content = anchors[place[start]].view(np.int64), hashes(start, length).view(np.int64)
        order = np.lexsort((start, content, anchor))
        known = np.zeros(len(start), bool)
        known[order[1:]] = ((anchor[order[1:]] == anchor[order[:-1]])
                            & (content[order[1:]] == content[order[:-1]]))
        own = owner[start]
        doc_id, first = np.array(docs, np.int64)[own], np.array(firsts, np.int64)[own]
        begin = start - (ends - lengths)[own] + first
        # Known segments that overlap become one row.
        leads = np.append(True, ~(known[1:] & known[:-1] & (own[1:] == own[:-1])
                                  & (start[1:] <= start[:-1] + length[:-1])))
        lead = np.flatnonzero(leads)
        last = np.append(lead[1:], len(start)) - 1
        length = start[last] + length[last] - start[lead]
        key = np.where(known[lead], hashes(start[lead], 8).view(np.int64) ^ (doc_id[lead] << 20) ^ begin[lead],
                       anchor[lead])
        yield pa.RecordBatch.from_arrays([
            pa.array(key), pa.array(content[lead], mask=known[lead]), pa.array(doc_id[lead]),
            pa.array(begin[lead]), pa.array(length.astype(np.int32)),
            pa.array((place[start[lead]] - start[lead]).astype(np.int32))],
            ["anchor", "content", "doc_id", "start", "length", "inside"])


def mark_segments(segments: DataFrame) -> DataFrame:
    """Segments that go, and those that must be compared (``anchor`` not null), listed by document."""
    around = Window.partitionBy("anchor")
    ordered = around.orderBy("content", "doc_id", "start")
    marked = (segments
              .withColumn("again", F.col("content") == F.lag("content").over(ordered))
              .withColumn("several", F.min("content").over(around) != F.max("content").over(around)))
    goes = F.col("content").isNull() | F.coalesce("again", F.lit(False))
    marked = marked.filter(goes | F.col("several")).select(
        "doc_id", F.struct(F.when(~goes, F.col("anchor")).alias("anchor"),
                           "start", "length", "inside").alias("mark"))
    return marked.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))


EDGE = "anchor long, doc_id long, start long, inside int, bytes binary"


def cut_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that must be compared."""
    for batch in batches:
        rows = []
        for doc_id, text, marks in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()),
                                       batch.column(2)):
            if not marks.is_valid:
                continue
            marks = marks.values.filter(marks.values.field("anchor").is_valid())
            if len(marks):
                data = text.as_py()
                rows += [(m["anchor"], doc_id, m["start"], m["inside"], data[m["start"]:m["start"] + m["length"]])
                         for m in marks.to_pylist()]
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["anchor", "doc_id", "start", "inside", "bytes"])


class Suffixes:
    """Suffixes of a row of bytes, each with an end, compared by their common length."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int):
        self.data, self.start, self.length = data, start, np.minimum(length, LENGTH)
        self.hashes = PrefixHashes(data, seed)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length of suffixes ``a[i]`` and ``b[i]``, by binary search over prefix hashes."""
        same, most = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        step = 1 << LENGTH.bit_length()
        while step := step >> 1:
            longer = np.minimum(same + step, most)
            equal = self.hashes(self.start[a], longer) == self.hashes(self.start[b], longer)
            same = np.where(equal, longer, same)
        return same

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Does suffix ``a[i]`` come before suffix ``b[i]``? A prefix comes before what continues it."""
        same = self.common(a, b)
        a_ends, b_ends = same >= self.length[a], same >= self.length[b]
        last = len(self.data) - 1
        byte_a = self.data[np.minimum(self.start[a] + same, last)]
        byte_b = self.data[np.minimum(self.start[b] + same, last)]
        return np.where(a_ends, ~b_ends, ~b_ends & (byte_a < byte_b))

    def sort(self, group_start: np.ndarray, group_end: np.ndarray) -> np.ndarray:
        """Mergesort within groups of neighbouring suffixes; all runs of a width merge at once."""
        order = np.arange(len(self.start))
        within, width = order - group_start, 1
        while width < (group_end - group_start).max():
            run = within // width
            left = run % 2 == 0
            other = group_start + np.where(left, run + 1, run - 1) * width
            low, high = np.minimum(other, group_end), np.minimum(other + width, group_end)
            begin, open_ = low.copy(), np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                own, met = order[open_], order[middle]
                # Equal suffixes stay in their order: those of the left run come first.
                earlier = np.where(left[open_], self.before(met, own), ~self.before(own, met))
                low[open_[earlier]], high[open_[~earlier]] = middle[earlier] + 1, middle[~earlier]
                open_ = open_[low[open_] < high[open_]]
            merged = np.empty_like(order)
            merged[group_start + run // 2 * 2 * width + within % width + low - begin] = order
            order, width = merged, width * 2
        return order

    def shared(self, order: np.ndarray, group: np.ndarray) -> np.ndarray | None:
        """Common length of each suffix with the one before it, -1 at a group's first.

        None if a comparison of the bytes shows that two hashes were equal by chance.
        """
        same = self.common(order[:-1], order[1:])
        same[group[order[:-1]] != group[order[1:]]] = 0
        offset = np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
        left = self.data[np.repeat(self.start[order[:-1]], same) + offset]
        if (left != self.data[np.repeat(self.start[order[1:]], same) + offset]).any():
            return None
        return np.append(-1, np.where(group[order[:-1]] == group[order[1:]], same, -1))


def sorted_runs(data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray):
    """Order of the suffixes in their groups, and the common lengths of neighbours."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(first, len(group)))
    begin = np.repeat(first, size)
    seed = 1
    while True:
        suffixes = Suffixes(data, start, length, seed)
        order = suffixes.sort(begin, begin + np.repeat(size, size))
        shared = suffixes.shared(order, group)
        if shared is not None:
            return order, shared
        seed += 1


def repeated_parts(group: np.ndarray, texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For segments in order of group and occurrence: the bytes that occurred before, from and to.

    All strings of a segment hold its anchor, so what goes is one run.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.cumsum(length) - length
    anchor = start + inside
    forward, same_forward = sorted_runs(data, anchor, length - inside, group)
    backward, same_backward = sorted_runs(data[::-1].copy(), len(data) - anchor, inside, group)
    begin, end = length.copy(), np.zeros_like(length)
    for before in range(LENGTH - ANCHOR + 1):
        fits = (inside >= before) & (length - inside >= LENGTH - before)
        runs = np.empty((2, len(texts)), np.int64)
        runs[0, forward] = np.cumsum(same_forward < LENGTH - before)
        runs[1, backward] = np.cumsum(same_backward < before)
        own = np.flatnonzero(fits)
        run = runs[0, own] * (len(texts) + 1) + runs[1, own]
        order = np.argsort(run, kind="stable")
        again = own[order[1:][run[order[1:]] == run[order[:-1]]]]
        begin[again] = np.minimum(begin[again], inside[again] - before)
        end[again] = np.maximum(end[again], inside[again] - before + LENGTH)
    return begin, end


def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated parts of segments that come sorted by anchor and occurrence."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        anchor, doc_id, start, inside = (table.column(i).to_numpy() for i in range(4))
        group = np.cumsum(np.append(True, anchor[1:] != anchor[:-1]))
        begin, end = repeated_parts(group, table.column(4).to_pylist(), inside.astype(np.int64))
        goes = end > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id[goes]), pa.array((start + begin)[goes]), pa.array((start + end)[goes])],
            ["doc_id", "start", "stop"])

    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size > EDGES:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield compare(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield compare(pa.Table.from_batches(held))


KEPT = "struct<kept: binary, n_removed: long, n_spans: long>"


def cut_text(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The bytes of a text outside the given parts."""
    for text, marks, parts in batches:
        rows = []
        for data, mark, part in zip(text.cast(pa.binary()), marks, parts):
            data, goes = data.as_py() or b"", []
            if mark.is_valid:
                known = mark.values.filter(mark.values.field("anchor").is_null())
                start = known.field("start").to_numpy()
                goes += zip(start.tolist(), (start + known.field("length").to_numpy()).tolist())
            if part.is_valid:
                goes += zip(part.values.field("start").to_pylist(), part.values.field("stop").to_pylist())
            kept, at, removed, spans = [], 0, 0, 0
            for start, stop in sorted(goes):
                if start > at or not spans:
                    spans += 1
                    kept.append(data[at:start])
                    at = start
                removed += max(stop - at, 0)
                at = max(at, stop)
            rows.append({"kept": b"".join([*kept, data[at:]]), "n_removed": removed, "n_spans": spans})
        yield pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()),
                                        ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    uses = texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    if uses.filter("n > 1 or doc_id is null").isEmpty():
        return remove_from_unique(texts)
    # The keys are written, as they could differ if they were computed again.
    keyed = checkpoint(texts.orderBy("doc_id", F.xxhash64("text"))
                       .withColumn("row", F.monotonically_increasing_id()))
    cut = remove_from_unique(keyed.select(F.col("row").alias("doc_id"), "text"))
    return (cut.withColumnRenamed("doc_id", "row").join(keyed.select("row", "doc_id"), "row")
            .select("doc_id", "text", "kept", "n_removed", "n_spans"))


def remove_from_unique(texts: DataFrame) -> DataFrame:
    """``remove_repeats`` for ``doc_id`` and ``text`` with unique ids.

    The texts are joined with what is known of them twice. Both joins have the same inputs, so
    that Spark shuffles the texts once and uses them again.
    """
    marks = mark_segments(texts.mapInArrow(cut_segments, SEGMENTS))
    marked = texts.join(marks, "doc_id", "left")
    compared = F.exists("marks", lambda mark: mark["anchor"].isNotNull())
    edges = (marked.select("doc_id", F.when(compared, F.col("text")).alias("text"),
                           F.when(compared, F.col("marks")).alias("marks")).mapInArrow(cut_edges, EDGE)
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start"))
    parts = (edges.mapInArrow(compare_edges, "doc_id long, start long, stop long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("parts")))
    cut = marked.join(parts, "doc_id", "left").select(
        "doc_id", "text", F.arrow_udf(cut_text, KEPT)("text", "marks", "parts").alias("cut"))
    return cut.select("doc_id", "text", "cut.*")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it occurred before, and a digest of the rest."""
    cut = remove_repeats(tables.read_documents(spark, folder))
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed",
                      "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
