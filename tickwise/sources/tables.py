"""Readers for the project's Parquet tables.

Each table is read with ``spark.read.parquet`` and projected to its
declared columns, so Catalyst prunes the scan to what a job uses and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEWS_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PRICES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("list_id", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
])

SCHEMAS = {
    "news": NEWS_SCHEMA,
    "prices": PRICES_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "modifiers": MODIFIERS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared column types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_news(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news")


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prices")


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon")


def read_modifiers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "modifiers")


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def watchlist_symbols(watchlist: DataFrame, list_id: int, limit: int = 10_000) -> list[str]:
    """The distinct symbols of one named list in position order (first position wins).

    A list names the columns of a wide output (one per symbol), so it must
    be small; more than ``limit`` entries is refused rather than collected.
    """
    rows = (watchlist.filter(F.col("list_id") == list_id)
            .select("position", "symbol").dropDuplicates(["position"])
            .orderBy("position").limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"watchlist {list_id} has more than {limit} symbols")
    symbols: list[str] = []
    for r in rows:
        if r["symbol"] not in symbols:
            symbols.append(r["symbol"])
    return symbols
