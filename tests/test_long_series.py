"""Series in blocks of time against one pass over the whole series. All values are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tickwise.operators import indicators, long_series, prices


@pytest.fixture(scope="module")
def ticks(spark):
    """One symbol with most of the ticks; missing values, also at the start and for a whole hour."""
    rng = np.random.default_rng(0)
    start, rows = dt.datetime(2024, 1, 2), []
    for symbol, count in (("BUSY", 20_000), ("CALM", 300), ("NONE", 50)):
        for at in range(count):
            missing = symbol == "NONE" or at < 70 or 4000 < at < 9000 or rng.random() < 0.1
            rows.append((symbol, start + dt.timedelta(seconds=at), None if missing else float(rng.uniform(10, 90))))
    return spark.createDataFrame(rows, "symbol string, date timestamp, close double").repartition(6)


@pytest.fixture(params=["minute", "hour", "year"])
def block(request):
    return F.date_trunc(request.param, "date")


def test_averages_equal_one_pass(ticks, block):
    columns = ["symbol", "date", "close", "ema_12", "ema_26"]
    got, want = long_series.add_emas(ticks, block), indicators.add_emas(ticks)
    assert got.columns == columns
    assert_same_rows(spark_rows(got, columns), spark_rows(want, columns), 2, rel=1e-10, abs_=1e-10)


def test_macd_equals_one_pass(ticks, block):
    columns = ["symbol", "date", "close", "macd", "signal_line"]
    got, want = long_series.add_macd(ticks, block), indicators.add_macd(ticks)
    assert_same_rows(spark_rows(got, columns), spark_rows(want, columns), 2, rel=1e-9, abs_=1e-9)


def test_filled_values_equal_one_pass(ticks, block):
    columns = ["symbol", "date", "close", "close_filled"]
    got, want = long_series.forward_fill(ticks, block), prices.forward_fill(ticks, ["close"])
    assert_same_rows(spark_rows(got, columns), spark_rows(want, columns), 2)


def test_one_long_series_is_shared_by_many_tasks(spark, ticks):
    busy = ticks.filter("symbol = 'BUSY'")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        averaged = long_series.add_emas(busy, F.date_trunc("minute", "date"))
        assert averaged.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
