"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

Two fingerprints that differ in at most d bits agree in at least one of d + 1 fixed
pieces, so fingerprints meet only where a piece is equal. There they are sorted by
Gray rank, which puts codes that share many bits next to each other. Runs of neighbours
form the nodes of a tree; a node holds the bits that all codes below it share. Two nodes
that differ in more than d shared bits are dropped with all their pairs.

Links are joined to components within each task first, so that a large group of near
copies yields one link per fingerprint and never all its pairs. Null, empty and blank
texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.components import connected_components
from tickwise.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Children of a tree node.
FANOUT = 16
# More fingerprints than this under one key are split; every pair of parts is compared.
LARGEST_GROUP = 20_000
# Node pairs that are expanded at a time.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: str, size: int) -> int:
    """SimHash of the word shingles of a text, as an unsigned number."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - size + 1, 1)
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        begin = starts[at:min(at + (1 << 16), last)]
        end = ends[np.minimum(np.arange(at, at + len(begin)) + size, len(words)) - 1]
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(begin.tolist(), end.tolist())],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number."""
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [fingerprint(value.as_py() or "", size) for value in batch]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(code: Column) -> Column:
    """The place of a code in Gray order: each bit is the parity of the bits from the top to it."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a[i]`` and ``b[i]``; ``parent`` then gives the smallest member."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def tree_levels(codes: np.ndarray, group_starts: np.ndarray) -> list[tuple]:
    """From the groups down to single codes: where nodes begin, which bits their codes share."""
    ends = np.append(group_starts[1:], len(codes))
    within = np.arange(len(codes)) - np.repeat(group_starts, ends - group_starts)
    widths, width = [], 1
    while width < (ends - group_starts).max():
        widths.append(width)
        width *= FANOUT
    starts = [group_starts, *(np.flatnonzero(within % w == 0) for w in reversed(widths))]
    if not widths:
        starts.append(group_starts)
    levels = []
    for begin in starts:
        every = np.bitwise_and.reduceat(codes, begin)
        levels.append((begin, ~(np.bitwise_or.reduceat(codes, begin) ^ every), every))
    return levels


def linked_codes(codes: np.ndarray, group_starts: np.ndarray, distance: int) -> np.ndarray:
    """For each code, the first one it is connected with by links inside its group.

    ``codes`` are sorted by group and Gray rank.
    """
    parent = np.arange(len(codes))
    levels = tree_levels(codes, group_starts)
    nodes = np.arange(len(group_starts))
    open_ = [(0, nodes, nodes)]
    while open_:
        level, left, right = open_.pop()
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            open_ += [(level, left[half:], right[half:]), (level, left[:half], right[:half])]
            continue
        _, shared, bits = levels[level]
        apart = np.bitwise_count((bits[left] ^ bits[right]) & shared[left] & shared[right])
        left, right = left[apart <= distance], right[apart <= distance]
        if level == len(levels) - 1:
            join_sets(parent, left, right)
            continue
        here, below = levels[level][0], levels[level + 1][0]
        child = np.append(np.searchsorted(below, here), len(below))
        n_left, n_right = child[left + 1] - child[left], child[right + 1] - child[right]
        # Cut long lists of pairs before they are expanded.
        for part in np.array_split(np.arange(len(left)),
                                   max(1, int((n_left * n_right).sum()) // PAIRS_AT_ONCE)):
            count = n_left[part] * n_right[part]
            pair = np.repeat(part, count)
            turn = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            a = child[left[pair]] + turn // n_right[pair]
            b = child[right[pair]] + turn % n_right[pair]
            open_.append((level + 1, a[a <= b], b[a <= b]))
    return parent


def link_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the codes of each group; rows come sorted by group and Gray rank."""
    def links(groups: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]).any(axis=1)))
        parent = linked_codes(codes.view(np.uint64), starts, distance)
        own = np.flatnonzero(parent != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(codes[own]), pa.array(codes[parent[own]])],
                                          ["code", "linked"])

    groups, codes = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    for batch in batches:
        more = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
        groups, codes = np.concatenate([groups, more]), np.concatenate([codes, batch.column(2).to_numpy()])
        last = np.flatnonzero((groups != groups[-1]).any(axis=1)) if len(groups) else []
        if len(codes) > 4 * LARGEST_GROUP and len(last):
            yield links(groups[:last[-1] + 1], codes[:last[-1] + 1])
            groups, codes = groups[last[-1] + 1:], codes[last[-1] + 1:]
    if len(codes):
        yield links(groups, codes)


def near_codes(codes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all of the distinct 64-bit ``code`` values within ``distance`` bits."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    pieces = F.array(*[
        (F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << high - low) - 1))
         + F.lit(i << 56)) for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    keyed = codes.select("code", F.explode(pieces).alias("piece"))
    large = (keyed.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > LARGEST_GROUP)
             .select("piece", F.ceil(F.col("n") / LARGEST_GROUP).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    split = (keyed.join(large, "piece", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("piece", (F.least("own", "other") * F.lit(1 << 31)
                               + F.greatest("own", "other")).alias("parts"), "code"))
    grouped = split.repartition("piece", "parts").sortWithinPartitions(
        "piece", "parts", gray_rank(F.col("code")))
    return grouped.mapInArrow(lambda batches: link_groups(batches, distance), "code long, linked long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id``, the smallest id of the documents it is linked to."""
    coded = checkpoint(docs.select(F.col(doc_id).alias("doc_id"),
                                   fingerprint_of(F.col(text), size).alias("code")))
    first = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_codes(first.select("code"), distance))
    rooted = (first.join(roots.withColumnRenamed("node", "code"), "code", "left")
              .withColumn("root", F.coalesce("root", "code")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (coded.join(rooted.join(smallest, "root").select("code", "component_id"), "code")
            .select("doc_id", "code", "component_id"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(tables.read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        "component_id")
