"""Spreading work over the cluster's cores and memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Rows that one task holds at most, about, when it sorts or groups narrow rows.
TASK_ROWS = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` narrow rows: one a core, or more if they would hold over ``TASK_ROWS``.

    Spark merges small partitions by their compressed bytes, which are few for regular
    rows such as those of a calendar. It keeps a number that is given to ``repartition``.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def spread(df: DataFrame, target: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``target`` partitions when it has fewer.

    A large input already arrives in many file splits and passes through
    untouched; a few unsplittable files (one Parquet row group, say) would
    otherwise put CPU-heavy per-row work such as headline scoring on one or
    two cores. Counting partitions runs no job for a scan, but for a shuffled
    input it runs the shuffle, so call this before shuffling.
    """
    try:
        want = target or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without RDD access (Spark Connect) keep their partitioning
    return df.repartition(want) if have < want else df
