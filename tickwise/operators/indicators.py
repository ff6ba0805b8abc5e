"""Technical indicators per symbol: differences, rolling statistics, RSI,
exponential averages, MACD and signal labels.

Windows count rows, not days (``rowsBetween``), and are always partitioned
by symbol and ordered by date, so the lag, the 14-row and the 20-row frames
share one exchange. The exponential averages are recurrences with no
window-aggregate form; they run in one grouped pandas pass per symbol on
the same partitioning. A symbol's group is bounded by its number of
trading days, so the group always fits in a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import gain, loss
from tickwise.operators.prices import (
    MODEL_END, MODEL_START, by_symbol, complete_bars, daily_returns)


def _frame(n: int) -> Window:
    return by_symbol().rowsBetween(1 - n, 0)


def price_diff(df: DataFrame, col: str = "close", out: str = "diff") -> DataFrame:
    """Change from the symbol's previous row."""
    return df.withColumn(out, F.col(col) - F.lag(col).over(by_symbol()))


def gain_loss(df: DataFrame, diff: str = "diff") -> DataFrame:
    """Non-negative gain and loss parts of a change; both null with the change."""
    return df.withColumns({"gain": gain(diff), "loss": loss(diff)})


def rolling_mean_col(col: str, n: int = 20) -> F.Column:
    """Trailing mean over this row and the n - 1 before it; null unless all n exist.

    A flat frame (maximum equal to minimum) returns its value exactly, so a
    halted series sits exactly on its bands instead of a rounding error off.
    """
    f = _frame(n)
    hi, lo = F.max(col).over(f), F.min(col).over(f)
    return F.when(F.count(col).over(f) == n, F.when(hi == lo, hi).otherwise(F.avg(col).over(f)))


def rolling_std_col(col: str, n: int = 20) -> F.Column:
    """Trailing sample deviation (divisor n - 1); null unless all n values exist; 0 when flat."""
    f = _frame(n)
    hi, lo = F.max(col).over(f), F.min(col).over(f)
    return F.when(F.count(col).over(f) == n,
                  F.when(hi == lo, F.lit(0.0)).otherwise(F.stddev_samp(col).over(f)))


def rolling_mean(df: DataFrame, col: str = "close", n: int = 20, out: str | None = None) -> DataFrame:
    return df.withColumn(out or f"sma_{n}", rolling_mean_col(col, n))


def rolling_std(df: DataFrame, col: str = "close", n: int = 20, out: str | None = None) -> DataFrame:
    return df.withColumn(out or f"std_{n}", rolling_std_col(col, n))


def bollinger_bands(df: DataFrame, col: str = "close", n: int = 20, k: float = 2.0,
                    keep_std: bool = False) -> DataFrame:
    """Moving average and the bands k sample deviations above and below it.

    The values are those of ``rolling_mean_col`` and ``rolling_std_col``, but each frame is
    counted and compared once for both.
    """
    std, f = f"std_{n}", _frame(n)
    measures = {"__count": F.count, "__max": F.max, "__min": F.min, "__avg": F.avg, "__dev": F.stddev_samp}
    out = df.withColumns({name: measure(col).over(f) for name, measure in measures.items()})
    complete, flat = F.col("__count") == n, F.col("__max") == F.col("__min")
    out = out.withColumns({
        f"sma_{n}": F.when(complete, F.when(flat, F.col("__max")).otherwise(F.col("__avg"))),
        std: F.when(complete, F.when(flat, F.lit(0.0)).otherwise(F.col("__dev"))),
    }).drop(*measures)
    out = out.withColumns({
        "upper_bollinger": F.col(f"sma_{n}") + F.lit(k) * F.col(std),
        "lower_bollinger": F.col(f"sma_{n}") - F.lit(k) * F.col(std),
    })
    return out if keep_std else out.drop(std)


def _rsi_parts(col: str, n: int, zero_seeded: bool):
    delta = F.col(col) - F.lag(col).over(by_symbol())
    g, l_ = gain(delta), loss(delta)
    if zero_seeded:
        g, l_ = F.coalesce(g, F.lit(0.0)), F.coalesce(l_, F.lit(0.0))
    return g, l_, _frame(n)


def add_rsi(df: DataFrame, col: str = "close", n: int = 14, zero_seeded: bool = False,
            out: str = "rsi") -> DataFrame:
    """Relative strength index from plain n-row means of gains and losses.

    ``100 * g / (g + l)``: 100 with only gains, 0 with only losses, null on a
    flat window. Without ``zero_seeded`` a missing change (a symbol's first
    row, or a gap in the input) keeps the window incomplete, so the first
    value is on row n + 1; with it the first change counts as 0 and the
    first value is on row n. These are plain means, not Wilder smoothing.
    """
    g, l_, f = _rsi_parts(col, n, zero_seeded)
    tmp = df.withColumns({"__gain": g, "__loss": l_})
    tmp = tmp.withColumns({"__count": F.count("__gain").over(f), "__g": F.avg("__gain").over(f),
                           "__l": F.avg("__loss").over(f)})
    value = F.lit(100.0) * F.try_divide(F.col("__g"), F.col("__g") + F.col("__l"))
    return tmp.withColumn(out, F.when(F.col("__count") == n, value)).drop("__gain", "__loss", "__count", "__g", "__l")


# ---------------------------------------------------------------------------
# Exponential averages (recursive; grouped pandas pass per symbol)
# ---------------------------------------------------------------------------

def ema_values(x: np.ndarray, span: float) -> np.ndarray:
    """``y1 = x1``, ``yt = (1 - a) * y(t-1) + a * xt`` with ``a = 2 / (span + 1)``.

    Leading missing values stay missing and the first present value seeds
    the average; a later missing value repeats the previous average.
    """
    return pd.Series(x).ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()


def _macd_frame(pdf: pd.DataFrame, col: str, fast: int, slow: int, signal: int,
                emas: bool) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="stable")
    x = pdf[col].to_numpy(dtype="float64", na_value=np.nan)
    e_fast = ema_values(x, fast)
    e_slow = ema_values(x, slow)
    macd = e_fast - e_slow
    sig = ema_values(macd, signal)
    cols = {"macd": macd, "signal_line": sig}
    if emas:
        cols = {f"ema_{fast}": e_fast, f"ema_{slow}": e_slow, **cols}
    return pdf.assign(**cols)


def add_macd(df: DataFrame, col: str = "close", fast: int = 12, slow: int = 26, signal: int = 9,
             keep_emas: bool = False) -> DataFrame:
    """MACD (fast EMA minus slow EMA) and its signal line, per symbol in date order.

    The grouped pass runs on the hash partitioning by symbol that the
    windows already use, so it adds no exchange.
    """
    new = ([f"ema_{fast}", f"ema_{slow}"] if keep_emas else []) + ["macd", "signal_line"]
    schema = T.StructType(df.schema.fields + [T.StructField(c, T.DoubleType()) for c in new])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _macd_frame(pdf, col, fast, slow, signal, keep_emas)

    out = df.groupBy("symbol").applyInPandas(run, schema)
    # pandas returns NaN where an average does not exist yet; make it null.
    return out.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in new})


def add_emas(df: DataFrame, col: str = "close", spans=(12, 26)) -> DataFrame:
    """Exponential averages of ``col`` for each span, as ``ema_<span>`` columns."""
    new = [f"ema_{s}" for s in spans]
    schema = T.StructType(df.schema.fields + [T.StructField(c, T.DoubleType()) for c in new])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        x = pdf[col].to_numpy(dtype="float64", na_value=np.nan)
        return pdf.assign(**{f"ema_{s}": ema_values(x, s) for s in spans})

    out = df.groupBy("symbol").applyInPandas(run, schema)
    return out.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in new})


# ---------------------------------------------------------------------------
# Bundles
# ---------------------------------------------------------------------------

INDICATOR_COLUMNS = ("rsi", "macd", "signal_line", "sma_20", "upper_bollinger", "lower_bollinger")


def with_indicators(bars: DataFrame) -> DataFrame:
    """Bars with zero-seeded RSI, MACD, signal line and 20-bar Bollinger bands.

    Rows where any of the six is missing are dropped afterwards, so dropping
    changes no kept value.
    """
    df = add_rsi(bars, "close", 14, zero_seeded=True)
    df = bollinger_bands(df, "close", 20, 2.0)
    df = add_macd(df, "close")
    return df.na.drop("any", subset=list(INDICATOR_COLUMNS))


def technical_indicators(prices: DataFrame, start=MODEL_START, end=MODEL_END) -> DataFrame:
    """The forecast's indicator bundle over complete bars of the period."""
    return with_indicators(complete_bars(prices, start, end, True)).select(
        "symbol", "date", "open", "high", "low", "close", "volume",
        "rsi", "macd", "signal_line", "sma_20", "upper_bollinger", "lower_bollinger")


def technical_analysis(filled: DataFrame) -> DataFrame:
    """Aligned, forward-filled closes with returns, bands, RSI and MACD.

    Warm-up rows are kept, with null indicators.
    """
    df = daily_returns(filled, "close_filled")
    df = bollinger_bands(df, "close_filled", 20, 2.0)
    df = add_rsi(df, "close_filled", 14, zero_seeded=False)
    df = add_macd(df.drop("close"), "close_filled")
    return df.select("symbol", "date", F.col("close_filled").alias("close"), "daily_return", "sma_20",
                     "upper_bollinger", "lower_bollinger", "rsi", "macd", "signal_line")


def missing_close_report(filled: DataFrame) -> DataFrame:
    """Missing closes per symbol on the aligned calendar, before and after the fill."""
    return filled.groupBy("symbol").agg(
        F.count_if(F.col("close").isNull()).alias("missing_before_fill"),
        F.count_if(F.col("close_filled").isNull()).alias("missing_after_fill"))


def indicator_signals(ta: DataFrame) -> DataFrame:
    """Labels per symbol-day: RSI zone, position against the bands, MACD against its signal."""
    rsi, close = F.col("rsi"), F.col("close")
    upper, lower = F.col("upper_bollinger"), F.col("lower_bollinger")
    macd, sig = F.col("macd"), F.col("signal_line")
    rsi_signal = (F.when(rsi.isNull(), F.lit(None).cast("string"))
                  .when(rsi > 70, "overbought").when(rsi < 30, "oversold").otherwise("neutral"))
    band_signal = (F.when(close.isNull() | upper.isNull() | lower.isNull(), F.lit(None).cast("string"))
                   .when(close > upper, "above").when(close < lower, "below").otherwise("within"))
    macd_signal = (F.when(macd.isNull() | sig.isNull(), F.lit(None).cast("string"))
                   .when(macd > sig, "above").when(macd < sig, "below").otherwise("equal"))
    return ta.select("symbol", "date", "close", "rsi", "upper_bollinger", "lower_bollinger",
                     "macd", "signal_line", rsi_signal.alias("rsi_signal"),
                     band_signal.alias("band_signal"), macd_signal.alias("macd_signal"))


def signal_days(signals: DataFrame) -> DataFrame:
    """Days on which a symbol was overbought, oversold or closed outside its bands."""
    keep = (F.col("rsi_signal").isin("overbought", "oversold")
            | F.col("band_signal").isin("above", "below"))
    return signals.filter(keep).select("symbol", "date", "close", "rsi", "upper_bollinger",
                                       "lower_bollinger", "rsi_signal", "band_signal")


def signal_outcomes(prices: DataFrame, start=MODEL_START, end=MODEL_END) -> DataFrame:
    """What followed each signal of a symbol: days, mean return to the next bar, share of rises.

    ``usual_return`` is the symbol's mean over all its rows, to compare with. Rows without
    a next bar, or with a close of 0, don't count.
    """
    bars = complete_bars(prices, start, end, True)
    rows = with_indicators(bars.withColumn("next_close", F.lead("close").over(by_symbol())))
    rows = rows.withColumn("next_return", F.try_divide("next_close", "close") - 1).filter("next_return is not null")
    rows = rows.withColumn("usual_return", F.avg("next_return").over(Window.partitionBy("symbol")))
    close, rsi = F.col("close"), F.col("rsi")
    given = {
        "overbought": rsi > 70,
        "oversold": rsi < 30,
        "above_bands": close > F.col("upper_bollinger"),
        "below_bands": close < F.col("lower_bollinger"),
        "macd_above": F.col("macd") > F.col("signal_line"),
        "macd_below": F.col("macd") < F.col("signal_line"),
    }
    signals = F.array_compact(F.array(*[F.when(when, name) for name, when in given.items()]))
    return (rows.select("symbol", F.explode(signals).alias("signal"), "next_return", "usual_return")
            .groupBy("symbol", "signal")
            .agg(F.count("next_return").alias("days"),
                 F.avg("next_return").alias("mean_next_return"),
                 F.avg((F.col("next_return") > 0).cast("double")).alias("up_share"),
                 F.max("usual_return").alias("usual_return")))
