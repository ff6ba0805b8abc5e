"""Properties of the indicator and scaling operators on the smallest tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tickwise.operators import features as ft
from tickwise.operators import indicators as ind
from tickwise.operators.prices import forward_fill_closes
from tickwise.sources.tables import read_prices

COLS = ["symbol", "date", "close", "rsi", "upper_bollinger", "lower_bollinger", "macd", "signal_line"]


def _signals(prices):
    return ind.indicator_signals(ind.technical_analysis(forward_fill_closes(prices)))


def test_partitioning_and_row_order_do_not_matter(spark, tiny_dir):
    prices = read_prices(spark, tiny_dir)
    a = spark_rows(_signals(prices.repartition(1)), COLS)
    b = spark_rows(_signals(prices.repartition(7).orderBy(F.rand(3))), COLS)
    assert_same_rows(a, b, 2, rel=0, abs_=0)


def test_symbols_do_not_affect_each_other(spark, tiny_dir):
    prices = read_prices(spark, tiny_dir)
    bars = ind.technical_indicators(prices)
    one = bars.select("symbol").first()["symbol"]
    alone = ind.technical_indicators(prices.filter(F.col("symbol") == one))
    cols = ["symbol", "date", "rsi", "macd", "signal_line", "sma_20", "upper_bollinger"]
    assert_same_rows(spark_rows(bars.filter(F.col("symbol") == one), cols), spark_rows(alone, cols), 2,
                     rel=0, abs_=0)


def test_a_later_price_changes_no_earlier_indicator(spark, tiny_dir):
    prices = read_prices(spark, tiny_dir)
    cut = dt.date(2016, 1, 1)
    bumped = prices.withColumn("close", F.when(F.col("date") >= cut, F.col("close") * 3).otherwise(F.col("close")))
    cols = ["symbol", "date", "rsi", "sma_20", "upper_bollinger", "lower_bollinger", "macd", "signal_line"]
    before = ind.technical_indicators(prices).filter(F.col("date") < cut)
    after = ind.technical_indicators(bumped).filter(F.col("date") < cut)
    assert_same_rows(spark_rows(before, cols), spark_rows(after, cols), 2, rel=0, abs_=0)


def test_rsi_stays_in_range(spark, tiny_dir):
    rsi = ind.add_rsi(read_prices(spark, tiny_dir).filter(F.col("close").isNotNull() & ~F.isnan("close")))
    bad = rsi.filter((F.col("rsi") < 0) | (F.col("rsi") > 100)).count()
    assert bad == 0


def test_test_rows_never_move_the_scaler(spark):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    split = ft.chronological_split(df)
    changed = split.withColumn("close", F.when(F.col("split") == "test", F.lit(1e6)).otherwise(F.col("close")))
    a = ft.minmax_fit(split, ("close",)).collect()
    b = ft.minmax_fit(changed, ("close",)).collect()
    assert a == b
