"""What trading on an indicator's signals would have earned.

A strategy holds either money or the stock. As buying while invested and selling while not
change nothing, what it holds follows from the last signal alone, so a window finds it
without a step-by-step simulation. Values are kept as sums of logarithms, which windows can add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strategy_signals() -> dict[str, Column]:
    """Per strategy: true where it buys, false where it sells, null where it does neither."""
    def signal(buy: Column, sell: Column) -> Column:
        return F.when(buy, True).when(sell, False)

    rsi, close, macd, line = map(F.col, ("rsi", "close", "macd", "signal_line"))
    return {
        "rsi": signal(rsi < 30, rsi > 70),
        "bands": signal(close < F.col("lower_bollinger"), close > F.col("upper_bollinger")),
        "macd": signal(macd > line, macd < line),
    }


def signal_backtest(indicators: DataFrame) -> DataFrame:
    """Per symbol and strategy: purchases, steps spent invested, return, and the worst fall on the way.

    Each strategy starts with money, acts on a row's signal at the next row's close, always with
    everything it has, and pays no costs. ``hold_return`` is what holding the stock throughout
    earned. Rows whose close isn't above 0 don't count.
    """
    symbol = Window.partitionBy("symbol").orderBy("date")
    so_far = symbol.rowsBetween(Window.unboundedPreceding, 0)
    rows = indicators.filter("close > 0")
    signals = strategy_signals()
    # All strategies share the partitioning by symbol; they become rows only after the windows.
    rows = rows.select("symbol", "date", "close", F.log(F.col("close") / F.lag("close").over(symbol)).alias("step"), *[
        F.coalesce(F.last(signal, ignorenulls=True).over(so_far), F.lit(False)).alias(f"{name}_wants")
        for name, signal in signals.items()])
    # What is held after this row's trade is what the row before wanted.
    rows = rows.select("*", *[F.lag(f"{name}_wants", 1, False).over(symbol).alias(f"{name}_holds") for name in signals])
    rows = rows.select("*", *[F.lag(f"{name}_holds", 1, False).over(symbol).alias(f"{name}_held") for name in signals])
    rows = rows.select("*", *[F.sum(F.when(F.col(f"{name}_held"), F.col("step")).otherwise(0.0)).over(so_far)
                              .alias(f"{name}_value") for name in signals])
    rows = rows.select("*", *[(F.col(f"{name}_value") - F.max(f"{name}_value").over(so_far)).alias(f"{name}_fall")
                              for name in signals])

    def result(name: str) -> Column:
        holds, held = F.col(f"{name}_holds"), F.col(f"{name}_held")
        return F.struct(
            F.lit(name).alias("strategy"),
            F.count_if(holds & ~held).alias("trades"),
            F.count_if(held).alias("rows_held"),
            F.expm1(F.max_by(f"{name}_value", "date")).alias("total_return"),
            (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("hold_return"),
            # Adding 0 turns -0.0 into 0.0.
            (F.lit(0.0) - F.expm1(F.min(f"{name}_fall"))).alias("worst_fall"))

    results = rows.groupBy("symbol").agg(F.array(*map(result, signals)).alias("results"))
    return results.select("symbol", F.inline("results"))
