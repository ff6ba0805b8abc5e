"""Recurrences over series that are too long for one task, such as ticks of one symbol.

The window operators give each symbol to one task, which suits daily bars. Here a series is cut
into blocks of time. What a block does to a running value is the same step whatever the value
is when the block begins: an exponential average shrinks by a factor and gains a sum, a forward
fill takes the block's last value if it has one. These steps are worked out for all blocks in
parallel. Following them from block to block takes one row for each block; then every block is
finished in parallel from the value that it begins with.

``block`` is a column that never falls while ``date`` rises, such as ``date_trunc('day', date)``.
A block is one task's work at most. Rows with equal symbol and date have no defined order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import nan_to_null
from tickwise.operators.indicators import ema_values

BLOCK = ["symbol", "_block"]


def forward_fill(df: DataFrame, block: Column, col: str = "close", out: str = "close_filled") -> DataFrame:
    """Carries each symbol's last present value forward; values before the first stay null."""
    blocked = df.withColumn("_block", block)
    present = F.when(F.col(col).isNotNull(), F.col("date"))
    ends = blocked.groupBy(*BLOCK).agg(F.max_by(col, present).alias("_end"))
    before = Window.partitionBy("symbol").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*BLOCK, F.last("_end", ignorenulls=True).over(before).alias("_start"))
    inside = Window.partitionBy(*BLOCK).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (blocked.join(starts, BLOCK)
            .withColumn(out, F.coalesce(F.last(col, ignorenulls=True).over(inside), "_start")).drop("_block", "_start"))


def _follow(spans: tuple[int, ...]):
    """A function from one symbol's blocks to the averages with which each begins."""
    def follow(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("_block")
        for span in spans:
            value, starts = np.nan, []
            for n, first, gain in zip(steps["_n"], steps["_first"], steps[f"_gain_{span}"]):
                starts.append(value)
                if n:
                    # Beginning with its own first value is the same as being seeded by it.
                    value = (1 - 2 / (span + 1)) ** n * (first if np.isnan(value) else value) + gain
            steps[f"_start_{span}"] = starts
        return steps[[*BLOCK, *(f"_start_{span}" for span in spans)]]
    return follow


def add_emas(df: DataFrame, block: Column, col: str = "close", spans: tuple[int, ...] = (12, 26),
             names: tuple[str, ...] | None = None) -> DataFrame:
    """Exponential averages as in ``indicators.add_emas``, equal to them within rounding.

    The new columns are called ``ema_<span>`` or as in ``names``.
    """
    names = names or tuple(f"ema_{span}" for span in spans)
    blocked = df.withColumns({"_block": block, "_value": nan_to_null(col)})
    # How many present values follow in the block: each takes its share of an earlier one.
    later = Window.partitionBy(*BLOCK).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    aged = blocked.select(*BLOCK, "date", "_value").withColumn("_later", F.count("_value").over(later))
    gains = [F.coalesce(F.sum(F.col("_value") * (2 / (span + 1)) * F.pow(F.lit(1 - 2 / (span + 1)), "_later")),
                        F.lit(0.0)).alias(f"_gain_{span}") for span in spans]
    steps = aged.groupBy(*BLOCK).agg(
        F.count("_value").alias("_n"), *gains,
        F.min_by("_value", F.when(F.col("_value").isNotNull(), F.col("date"))).alias("_first"))
    kinds = [blocked.schema[name] for name in BLOCK]
    starts = steps.groupBy("symbol").applyInPandas(_follow(spans), T.StructType(
        [*kinds, *(T.StructField(f"_start_{span}", T.DoubleType()) for span in spans)]))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", kind="stable")
        values = rows["_value"].to_numpy(dtype="float64", na_value=np.nan)
        return rows.assign(**{name: ema_values(np.append(rows[f"_start_{span}"].iloc[0], values), span)[1:]
                              for span, name in zip(spans, names)})

    joined = blocked.join(starts, BLOCK)
    schema = T.StructType([*joined.schema.fields, *(T.StructField(name, T.DoubleType()) for name in names)])
    done = joined.groupBy(*BLOCK).applyInPandas(finish, schema)
    return done.withColumns({name: nan_to_null(name) for name in names}).drop(
        "_block", "_value", *(f"_start_{span}" for span in spans))


def add_macd(df: DataFrame, block: Column, col: str = "close", fast: int = 12, slow: int = 26,
             signal: int = 9) -> DataFrame:
    """``macd`` and ``signal_line`` as in ``indicators.add_macd``, equal to them within rounding."""
    averaged = add_emas(df, block, col, (fast, slow), ("_fast", "_slow"))
    return add_emas(averaged.withColumn("macd", F.col("_fast") - F.col("_slow")).drop("_fast", "_slow"),
                    block, "macd", (signal,), ("signal_line",))
