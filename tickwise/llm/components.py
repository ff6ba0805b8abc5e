"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them.

    The minimum is aggregated before it is joined back, so that a node with very many
    neighbours doesn't gather them in one task.
    """
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        near = near.unionByName(near.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    joined = near.join(least, "node")
    if both_ways:
        links = joined.filter(F.col("other") > F.col("node")).select("other", "least")
    else:
        links = joined.select("other", "least").unionByName(
            least.select(F.col("node").alias("other"), "least"))
    return (links.filter(F.col("other") != F.col("least"))
            .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node but the roots.

    ``edges`` has two columns of the same type; nulls and loops are ignored. The number of
    passes grows with the logarithm of the longest chain. Each pass is checkpointed.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    edges = checkpoint(edges.filter(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = checkpoint(_stars(_stars(edges, both_ways=True), both_ways=False))
