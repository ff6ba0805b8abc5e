"""Per-symbol RSI, band and MACD signals kept current as daily bars arrive.

A Structured Streaming job over a folder of price files. For every symbol and calendar day
the job keeps the close, the filled close, the indicators and the running averages. A new
batch is compared with these rows, which tells from which day on each symbol changes: from
the first new day for all symbols, from a late bar's day for its symbol. Only the days from
there on are calculated again. They need the twenty rows before them for the windows, and the
running averages of the last of these, from which the recurrences go on. A batch with one new
day thus reads 21 days and writes one, however long the history is.

A repeated bar changes nothing. Versions (see ``tickwise.streaming.versions``) make a run that
is stopped and restarted give the same result as an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.columns import in_date_range, nan_to_null
from tickwise.operators.indicators import add_rsi, bollinger_bands, ema_values, indicator_signals
from tickwise.operators.parallel import partitions_for
from tickwise.operators.prices import MODEL_END, MODEL_START, forward_fill
from tickwise.session import checkpoint
from tickwise.sources.tables import PRICES_SCHEMA
from tickwise.streaming.arrivals import arriving_files
from tickwise.streaming.versions import VersionedTable

KEYS = ["symbol", "date"]
# The longest window of an indicator.
CONTEXT_ROWS = 20
AVERAGES = {"ema_12": 12, "ema_26": 26, "signal_line": 9}


def continue_average(before: np.ndarray, values: np.ndarray, span: int) -> np.ndarray:
    """The running average of ``values`` that goes on from the last of ``before``."""
    return ema_values(np.append(before[-1:], values), span)[len(before[-1:]):]


def _with_averages(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fills the averages of one symbol's changed rows, which follow its unchanged ones."""
    pdf = pdf.sort_values("date", kind="stable")
    known = int((~pdf["changed"]).sum())
    old = {name: pdf[name].to_numpy(dtype="float64", na_value=np.nan)[:known] for name in AVERAGES}
    closes = pdf["close_filled"].to_numpy(dtype="float64", na_value=np.nan)[known:]
    fast, slow = (continue_average(old[name], closes, AVERAGES[name]) for name in ("ema_12", "ema_26"))
    signal = continue_average(old["signal_line"], fast - slow, AVERAGES["signal_line"])
    return pdf.assign(**{name: np.append(old[name], new) for name, new in zip(AVERAGES, (fast, slow, signal))})


def changes(table: VersionedTable, bars: DataFrame, days: list[dt.date], known: list[dt.date]) -> DataFrame:
    """``symbol`` and ``restart``, the first day that the new bars change, where there is one.

    ``days`` is the calendar with the new bars, ``known`` the one before.
    """
    if not known:
        return bars.select("symbol", F.lit(days[0]).alias("restart")).distinct()
    # Every known symbol has a row on every known day.
    symbols = table.read(F.col("date") == known[-1]).select("symbol")
    first = bars.agg(F.min("date")).first()[0]
    old = table.read(F.col("date") >= first).select(*KEYS, F.col("close").alias("old"))
    found = (bars.join(old, KEYS, "left").filter("close > old OR (close IS NOT NULL AND old IS NULL)")
             .groupBy("symbol").agg(F.min("date").alias("restart")))
    found = found.unionByName(bars.select("symbol").distinct().join(symbols, "symbol", "left_anti")
                              .withColumn("restart", F.lit(days[0])))
    new_days = sorted(set(days) - set(known))
    if new_days:
        found = found.unionByName(symbols.withColumn("restart", F.lit(new_days[0])))
    return found.groupBy("symbol").agg(F.min("restart").alias("restart"))


def changed_rows(table: VersionedTable, bars: DataFrame, days: list[dt.date], restarts: DataFrame) -> DataFrame:
    """The new rows of all symbols in ``restarts``, from their restart to the end of the calendar.

    All that is known of a symbol goes to one partition, once. There its days are made and
    measured, and the number of partitions follows from the number of these days.
    """
    spark = bars.sparkSession
    calendar = spark.createDataFrame([(day, days[max(at - CONTEXT_ROWS, 0)]) for at, day in enumerate(days)],
                                     "restart date, context date")
    partitions = partitions_for(spark, restarts.count() * len(days))
    # One row without a date stands for all days of its symbol from the restart on.
    restarts = restarts.join(F.broadcast(calendar), "restart").withColumn("date", F.lit(None).cast("date"))
    rows = restarts.unionByName(bars.select(*KEYS, "close"), allowMissingColumns=True)
    old = table.read(F.col("date") >= restarts.agg(F.min("context")).first()[0])
    if old is None:
        rows = rows.withColumns({name: F.lit(None).cast("double") for name in ("close_filled", *AVERAGES)})
    else:
        rows = rows.unionByName(old.select(*KEYS, "close", "close_filled", *AVERAGES), allowMissingColumns=True)
    of_symbol = Window.partitionBy("symbol")
    rows = (rows.repartition(partitions, "symbol")
            .withColumns({name: F.max(name).over(of_symbol) for name in ("restart", "context")})
            .filter("restart IS NOT NULL AND (date IS NULL OR date >= context)"))
    new_days = F.filter(F.lit(days), lambda day: day >= F.col("restart"))
    rows = rows.withColumn("date", F.explode(F.when(F.col("date").isNull(), new_days).otherwise(F.array("date"))))
    changed = F.col("date") >= F.col("restart")
    # A late bar may lie before the restart only if it changes nothing.
    new = rows.select(*KEYS, "close", F.when(changed, F.col("close")).otherwise(F.col("close_filled")).alias("value"),
                      *[F.when(~changed, F.col(name)).alias(name) for name in AVERAGES], changed.alias("changed"))
    new = new.groupBy(*KEYS).agg(*[F.max(name).alias(name) for name in ("close", "value", *AVERAGES, "changed")])
    filled = forward_fill(new, ["value"]).withColumnRenamed("value_filled", "close_filled").drop("value")
    measured = add_rsi(bollinger_bands(filled, "close_filled"), "close_filled").drop("sma_20")
    averaged = measured.groupBy("symbol").applyInPandas(_with_averages, T.StructType(measured.schema.fields))
    known = {name: F.when(~F.isnan(name), F.col(name)) for name in AVERAGES}
    return averaged.filter("changed").drop("changed").withColumns(known)


def update(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Brings the table up to date with a batch of bars."""
    if batch_id <= table.batch_id:
        return
    bars = checkpoint(batch.filter(in_date_range("date", MODEL_START, MODEL_END, False))
                      .groupBy(*KEYS).agg(F.max(nan_to_null("close")).alias("close")))
    known = [dt.date.fromisoformat(day) for day in table.notes.get("days", [])]
    days = sorted({*known, *(r["date"] for r in bars.select("date").distinct().collect())})
    restarts = checkpoint(changes(table, bars, days, known)) if not bars.isEmpty() else None
    rows = changed_rows(table, bars, days, restarts) if restarts and not restarts.isEmpty() else None
    table.commit(batch_id, rows, {"days": [day.isoformat() for day in days]})


def start(spark: SparkSession, source: str, state_dir: str, available_now: bool = True,
          files_per_batch: int | None = None) -> StreamingQuery:
    """Start (or resume, from ``state_dir``) the incremental signal job.

    A batch takes the files that have arrived, see ``arriving_files``.
    """
    root = state_dir.rstrip("/")
    reader = arriving_files(spark, PRICES_SCHEMA, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        update(VersionedTable(batch.sparkSession, f"{root}/signals", KEYS), batch, batch_id)

    writer = (reader.parquet(source).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The signals as of the latest complete batch."""
    rows = VersionedTable(spark, f"{state_dir.rstrip('/')}/signals", KEYS).read()
    if rows is None:
        raise FileNotFoundError(f"no completed batch under {state_dir}")
    return indicator_signals(rows.select(
        *KEYS, F.col("close_filled").alias("close"), "rsi", "upper_bollinger", "lower_bollinger",
        (F.col("ema_12") - F.col("ema_26")).alias("macd"), "signal_line"))
