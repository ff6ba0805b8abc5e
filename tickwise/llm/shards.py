"""A reproducible shuffle of rows into equally large shards.

Rows get gapless global numbers, in an order that depends only on their values. A
Feistel network permutes the numbers: it is a bijection on a power of two, and a
number that leaves the range of rows is permuted again until it is back (cycle
walking). The permuted position gives shard and slot by division, so anyone who
knows a row's number can compute where it is.

The number of rows in any two shards differs by one at most. Equal rows get
neighbouring numbers, in any order; null ids are numbered like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import tables

# Row numbers are counted within so many hash buckets; each is sorted by one task.
BUCKETS = 8192
ROUNDS = 4
# Steps after the first that a walk may take, in two nested loops so that rows that are back
# early stop early. Needing more has a chance under 2^-500; it is an error and drops nothing.
WALK = (16, 32)


def number_rows(df: DataFrame, keys: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``df`` with ``row_number`` from 0 and ``row_count``, the number of all rows.

    ``keys`` decide the order. Rows are counted per hash bucket first, so that no task
    sees more than one bucket; only the counts, one per bucket, meet in one task.
    """
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(everything), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("row_count"))
    within = Window.partitionBy("_bucket").orderBy(*keys)
    numbered = hashed.withColumn("_within", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(starts), "_bucket")
            .withColumn("row_number", F.col("_start") + F.col("_within"))
            .drop("_bucket", "_start", "_within"))


def feistel(number: Column, low_bits: Column, high_bits: Column, seed: int) -> Column:
    """One pass through the network, on the two halves of a ``low_bits + high_bits`` bit number."""
    def mixed(half: Column, bits: Column, turn: int) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
        return F.pmod(F.xxhash64(half, F.lit(seed), F.lit(turn)), size)

    low = F.pmod(number, F.call_function("shiftleft", F.lit(1).cast("long"), low_bits))
    high = F.call_function("shiftright", number, low_bits)
    for turn in range(0, ROUNDS, 2):
        low = low.bitwiseXOR(mixed(high, low_bits, turn))
        high = high.bitwiseXOR(mixed(low, high_bits, turn + 1))
    return F.call_function("shiftleft", high, low_bits).bitwiseOR(low)


def with_place(df: DataFrame, seed: int) -> DataFrame:
    """Adds ``_place``: where ``row_number`` comes in a fixed random order of all rows."""
    count = F.col("row_count")

    def step(at: Column) -> Column:
        return feistel(at, F.col("_low_bits"), F.col("_high_bits"), seed)

    def until_back(at: Column, steps: tuple[int, ...]) -> Column:
        if not steps:
            return step(at)
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps[0])), at, lambda x, _: F.when(
            x < count, x).otherwise(until_back(x, steps[1:])))

    lost = F.raise_error(F.lit("the walk did not return to the range of rows")).cast("long")
    return (df.withColumn("_bits", F.greatest(F.length(F.bin(count - 1)), F.lit(2)))
            .withColumn("_low_bits", F.shiftright("_bits", 1))
            .withColumn("_high_bits", F.col("_bits") - F.col("_low_bits"))
            .withColumn("_first", step(F.col("row_number")))
            .withColumn("_last", until_back(F.col("_first"), WALK))
            .withColumn("_place", F.when(F.col("_last") < count, F.col("_last")).otherwise(lost))
            .drop("_bits", "_low_bits", "_high_bits", "_first", "_last"))


def assign_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` and ``slot``, which replace columns of these names.

    Select narrow columns first: all of ``df`` is shuffled once.
    """
    placed = with_place(number_rows(df.drop("row_number", "row_count", "shard", "slot"), keys), seed)
    return (placed.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", ((F.col("_place") - F.col("shard")) / shards).cast("long"))
            .drop("_place", "row_count"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` shards, with size and checksum of each text."""
    docs = tables.read_documents(spark, folder).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, ["doc_id", "text_crc32", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
