"""Readers and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and texts of ``documents``; a null text counts as empty."""
    return read(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def sha256_of_list(items: Column) -> Column:
    """Lower-case hex SHA-256 of an array's values, joined by commas."""
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents of each class.

    The ids are picked by hash, so the sample is the same on every run. Only ids are
    sorted and broadcast; texts stay where they are read.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = [known.filter(F.col("label") == value).orderBy(*order).limit(limit) for value in (0, 1)]
    return docs.select("doc_id", "text").join(
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "label")
