"""Approximate nearest neighbours by multi-index hashing.

Vectors get binary codes: the signs after rotations that are learned so that little is lost by
rounding. Codes are split into bytes, and each byte position has its own index. Two codes
within the search radius differ in few bits in at least one byte (the pigeonhole principle),
so probing the near values of every byte finds all codes within the radius. Those are ranked
by their distance to the query in double precision.

The radius is calibrated on a sample so that nearly all true neighbours lie within it; among
all rows neighbours are closer than in the sample. A query with too few rows in its radius is
searched again without one. Null vectors, zero vectors, those with null or non-finite parts and
those of an unusual length take no part. Equal distances are ordered by id.
Rows that repeat an id count as further candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.session import checkpoint

BITS = 128
# Vectors that the rotations and the radius are learned from.
SAMPLE = 3000
# The share of true neighbours in the sample that the radius must hold.
WITHIN = 0.98
# Queries that are broadcast at a time.
QUERY_BLOCK = 20_000
POPCOUNT = np.bitwise_count(np.arange(256, dtype=np.uint8))


class BinaryCodes:
    """Rotations from vectors to codes, and the search radius in bits."""

    def __init__(self, sample: np.ndarray, neighbours: int):
        rng = np.random.default_rng(0)
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        size = centred.shape[1]
        rotations = []
        for _ in range(-(-BITS // size)):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for _ in range(20):  # alternate: round to signs, then turn towards them
                left, _, right = np.linalg.svd(centred.T @ np.where(centred @ turn > 0, 1.0, -1.0))
                turn = left @ right
            rotations.append(turn)
        self.rotation = np.hstack(rotations)[:, :BITS]
        self.radius = self.calibrate(sample, neighbours)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)

    def calibrate(self, sample: np.ndarray, neighbours: int) -> int:
        if len(sample) <= neighbours + 1:
            return BITS
        queries, codes = sample[:300], self.encode(sample)
        squares = (sample ** 2).sum(axis=1)
        distance = squares[None] - 2 * queries @ sample.T
        distance[np.arange(len(queries)), np.arange(len(queries))] = np.inf
        nearest = np.argpartition(distance, neighbours, axis=1)[:, :neighbours]
        bits = np.bitwise_count(codes[nearest] ^ codes[:len(queries), None]).sum(axis=2, dtype=np.int64)
        return int(np.quantile(bits, WITHIN, method="higher"))


class ByteIndex:
    """For each byte of the codes: the rows that have each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[self.rows[:, i], i], np.arange(257)) for i in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        pieces = self.codes.shape[1]
        each, rest = divmod(radius, pieces)
        found = np.zeros(len(self.codes), bool)
        for i in range(pieces):
            # If the first bytes differ by more than ``each``, some later one differs by less.
            near = np.flatnonzero(POPCOUNT[np.arange(256) ^ int(code[i])] <= each - (i > rest))
            low, high = self.starts[i][near], self.starts[i][near + 1]
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found[self.rows[at, i]] = True
        rows = np.flatnonzero(found)
        apart = np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)
        return rows[apart <= radius]


def vectors_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search(batches: Iterator[pa.RecordBatch], codes: BinaryCodes, ids: np.ndarray, queries: np.ndarray,
           radius: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest rows of a task for each query."""
    query_codes = codes.encode(queries)
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
    for batch in batches:
        if not len(batch):
            continue
        names, vectors = batch.column(0).to_numpy(), vectors_of(batch.column(1))
        index = ByteIndex(codes.encode(vectors))
        for i, (own, query) in enumerate(zip(ids.tolist(), queries)):
            rows = index.within(query_codes[i], radius)
            rows = rows[names[rows] != own]
            distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            distance, found = np.append(best[i][0], distance), np.append(best[i][1], names[rows])
            if len(found) > 4 * k:  # all that tie with the k-th stay for the sort
                close = distance <= np.partition(distance, k - 1)[k - 1]
                distance, found = distance[close], found[close]
            order = np.lexsort((found, distance))[:k]
            best[i] = distance[order], found[order]
    counts = [len(found) for _, found in best]
    if sum(counts):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, counts)), pa.array(np.concatenate([found for _, found in best])),
             pa.array(np.concatenate([distance for distance, _ in best]))], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Ids and vectors of the rows that take part."""
    typed = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                           F.col(embedding).cast("array<double>").alias("embedding"))
    finite = typed.filter(
        "embedding is not null and vec_id is not null"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)")
    usual = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.filter(F.size("embedding") == (usual["size"] if usual else 0))


def nearest(vectors: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance.

    ``is_query`` is a condition on ``vec_id``. Queries are sent to all rows in blocks.
    """
    context = vectors.sparkSession.sparkContext
    rows = usable(vectors, vec_id, embedding)
    schema = "query_id long, vec_id long, score double"
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    asked = rows.filter(is_query)
    blocks = asked.count() // QUERY_BLOCK + 1
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    result = None
    for block in range(blocks if len(picked) else 0):
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if not len(own):
            continue
        codes = BinaryCodes(np.stack(picked["embedding"]), k)
        ids, queries = own["vec_id"].to_numpy(), np.stack(own["embedding"])
        for radius in sorted({codes.radius, BITS}):
            shared = context.broadcast((codes, ids, queries, radius))
            found = (rows.mapInArrow(lambda b, s=shared: search(b, *s.value, k), schema)
                     .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k))
            if radius < BITS:  # those with fewer are searched again
                found = (found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("query_id")))
                         .filter(F.col("n") == k).drop("n"))
            found = checkpoint(found)
            result = found if result is None else result.unionByName(found)
            short = ~np.isin(ids, found.select("query_id").distinct().toPandas()["query_id"])
            ids, queries = ids[short], queries[short]
            if not len(ids):
                break
    if result is None:
        result = vectors.sparkSession.createDataFrame([], f"{schema}, rank int")
    return result.select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(tables.read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
