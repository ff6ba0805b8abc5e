"""Model preparation: the sentiment join, the chronological split, min-max
scaling fitted on training rows, one-hot flags and 60-row windows.

Everything after the join runs on the hash partitioning by symbol that the
indicators already have: the daily sentiment series is broadcast (its size
is bounded by the days of the modelling period), which keeps that
partitioning, and the split, the scaler statistics and the windows are all
window functions over ``partitionBy("symbol")``. Scaler statistics are
window aggregates rather than a grouped table joined back, so scaling adds
no exchange.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prices import MODEL_END, MODEL_START, by_symbol, filter_date_range

# Features in model order: the target (close) first, then the other
# technical columns, then sentiment; symbol flags follow.
SCALED_FEATURES = ("close", "volume", "rsi", "macd", "signal_line", "upper_bollinger",
                   "lower_bollinger", "sentiment_score_mean_day")
SEQUENCE_LENGTH = 60
TRAIN_RATIO = 0.8
# Days in the modelling period bound the broadcast daily series.
MAX_DAILY_ROWS = 10_000


def join_sentiment(indicators: DataFrame, daily: DataFrame, start=MODEL_START, end=MODEL_END) -> DataFrame:
    """Inner join of indicator rows with the day's mean sentiment on equal dates.

    The daily series is first restricted to the modelling period, which
    bounds it by the number of days in the period, and is then broadcast.
    Trading days without news drop out; nothing is carried forward.
    """
    days = filter_date_range(daily.select("date", "sentiment_score_mean_day"), start, end)
    if start is not None and end is not None:
        import datetime as dt
        span = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
        if span > MAX_DAILY_ROWS:
            return indicators.join(days, "date", "inner")
    return indicators.join(F.broadcast(days), "date", "inner")


def join_retention(indicators: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows per symbol before and after the sentiment join (after may be 0)."""
    before = indicators.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_before"))
    after = joined.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_after"))
    return (before.join(after, "symbol", "left")
            .select("symbol", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after")))


def chronological_split(joined: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Per symbol, rows 1..ceil(ratio * n) in date order train, the rest test.

    Adds ``row_idx`` (1-based), ``n_rows`` and ``split``.
    """
    whole = Window.partitionBy("symbol")
    df = joined.withColumns({"row_idx": F.row_number().over(by_symbol()).cast("long"),
                             "n_rows": F.count(F.lit(1)).over(whole)})
    # ceil(ratio * n) in exact integer arithmetic: ratio = p / q.
    frac = Fraction(ratio).limit_denominator(10**6)
    p, q = frac.numerator, frac.denominator
    cut = F.expr(f"(n_rows * {p} + {q - 1}) div {q}")
    return df.withColumn("split", F.when(F.col("row_idx") <= cut, F.lit("train")).otherwise(F.lit("test")))


def with_train_bounds(split: DataFrame, features=SCALED_FEATURES) -> DataFrame:
    """Adds ``<f>__min`` and ``<f>__max``: each feature's range over the symbol's train rows."""
    whole = Window.partitionBy("symbol")
    train = F.col("split") == "train"
    cols = {}
    for f in features:
        value = F.when(train, F.col(f).cast("double"))
        cols[f"{f}__min"] = F.min(value).over(whole)
        cols[f"{f}__max"] = F.max(value).over(whole)
    return split.withColumns(cols)


def scale_value(x, lo, hi):
    """``(x - min) / (max - min)``, dividing by 1 when the range is 0; nothing is clipped."""
    rng = hi - lo
    return (x - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)


def unscale_value(p, lo, hi):
    """The inverse of ``scale_value``."""
    rng = hi - lo
    return p * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo


def minmax_fit(split: DataFrame, features=SCALED_FEATURES) -> DataFrame:
    """Per symbol and feature, minimum and maximum over train rows only."""
    train = split.filter(F.col("split") == "train")
    stats = train.groupBy("symbol").agg(*[a for f in features for a in (
        F.min(F.col(f).cast("double")).alias(f"{f}__min"), F.max(F.col(f).cast("double")).alias(f"{f}__max"))])
    return stats.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"))
        for f in features])))


def minmax_transform(bounded: DataFrame, features=SCALED_FEATURES, suffix: str = "") -> DataFrame:
    """Scales every feature with its symbol's training bounds (columns from ``with_train_bounds``)."""
    return bounded.withColumns({
        f"{f}{suffix}": scale_value(F.col(f).cast("double"), F.col(f"{f}__min"), F.col(f"{f}__max"))
        for f in features})


def one_hot_symbol(df: DataFrame, symbols: list[str], index_col: str | None = "symbol_index") -> DataFrame:
    """One 0/1 integer column per listed symbol, in list order, none dropped.

    ``symbol_index`` is the symbol's 0-based place in the list, null when
    unlisted. Symbols compare exactly.
    """
    cols = {s: (F.col("symbol") == F.lit(s)).cast("int") for s in symbols}
    if index_col:
        pos = F.array_position(F.array(*[F.lit(s) for s in symbols]).cast("array<string>"), F.col("symbol"))
        cols[index_col] = F.when(pos > 0, (pos - 1).cast("int"))
    return df.withColumns(cols)


def feature_array(features, flags) -> F.Column:
    """The ordered model input row: scaled or raw features, then the flags, as doubles."""
    return F.array(*[F.col(f).cast("double") for f in features], *[F.col(f"`{s}`").cast("double") for s in flags])


def add_windows(df: DataFrame, row: F.Column, target: str = "close", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``x``, the ``length`` preceding feature rows in date order, and ``y``, this row's target.

    ``x`` is null unless all ``length`` earlier rows exist, so only full
    windows are kept downstream. The frame is a bounded row window per
    symbol: each output row copies ``length`` input rows, never more.
    """
    frame = by_symbol().rowsBetween(-length, -1)
    x = F.collect_list(row).over(frame)
    return df.withColumns({"x": F.when(F.size(x) == length, x), "y": F.col(target).cast("double")})


def sequence_counts(pooled: DataFrame) -> DataFrame:
    """Samples, steps and features per split of pooled windows."""
    return pooled.groupBy("split").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max(F.size("x")).cast("int").alias("steps"),
        F.max(F.size(F.get(F.col("x"), 0))).cast("int").alias("features"))


def ceil_ratio(n: int, ratio: float = TRAIN_RATIO) -> int:
    """Plain-Python form of the split size, for reports and tests."""
    return math.ceil(n * ratio)
