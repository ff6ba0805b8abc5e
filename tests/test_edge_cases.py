"""Hand-worked cases on small rows built by the tests (all values are invented)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwise.functions.columns import overall_rating, parse_article_time, quality_grade
from tickwise.operators import evaluation as ev
from tickwise.operators import features as ft
from tickwise.operators import indicators as ind
from tickwise.operators import news as nw
from tickwise.operators import prices as px
from tickwise.operators.sentiment import score_headlines

D0 = dt.date(2015, 1, 1)


def bars(spark, closes, symbol="AAAA1"):
    rows = [(symbol, D0 + dt.timedelta(days=i), c, c, c, c, 100) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                       "close double, volume long")


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_rsi_on_rising_falling_and_flat(spark):
    up = bars(spark, [float(i) for i in range(1, 31)])
    plain = by_date(ind.add_rsi(up, zero_seeded=False), "rsi")
    seeded = by_date(ind.add_rsi(up, zero_seeded=True), "rsi")
    assert all(v is None for v in plain[:14]) and all(v == 100.0 for v in plain[14:])
    assert all(v is None for v in seeded[:13]) and all(v == 100.0 for v in seeded[13:])
    down = by_date(ind.add_rsi(bars(spark, [float(i) for i in range(30, 0, -1)])), "rsi")
    assert all(v == 0.0 for v in down[14:])
    flat = bars(spark, [7.0] * 30)
    assert all(v is None for v in by_date(ind.add_rsi(flat), "rsi"))
    assert all(v == 0.0 for v in by_date(ind.add_macd(flat), "macd"))
    assert by_date(ind.bollinger_bands(flat, keep_std=True), "std_20")[19:] == [0.0] * 11


def test_rolling_statistics_and_bundle(spark):
    up = bars(spark, [float(i) for i in range(1, 31)])
    bb = ind.bollinger_bands(up, keep_std=True).orderBy("date").collect()
    assert bb[18]["sma_20"] is None and bb[19]["sma_20"] == 10.5
    assert math.isclose(bb[19]["std_20"], math.sqrt(35.0), rel_tol=1e-12)
    kept = ind.technical_indicators(up, None, None).count()
    assert kept == 11


def test_ema_seed_and_recurrence():
    import numpy as np

    assert list(ind.ema_values(np.array([10.0, 20.0, 30.0]), 3)) == [10.0, 15.0, 22.5]
    out = ind.ema_values(np.array([np.nan, np.nan, 10.0, 20.0]), 3)
    assert math.isnan(out[0]) and math.isnan(out[1]) and list(out[2:]) == [10.0, 15.0]


def test_late_listing_fill_and_returns(spark):
    rows = [("LATE1", D0 + dt.timedelta(days=i), c) for i, c in enumerate([None, 10.0, None, 12.0])]
    rows += [("FULL1", D0 + dt.timedelta(days=i), 1.0) for i in range(4)]
    rows = [(s, d, c, c, c, c, 1) for s, d, c in rows if not (s == "LATE1" and c is None and d == D0)]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, "
                                     "close double, volume long")
    filled = px.forward_fill_closes(df, None, None).filter("symbol = 'LATE1'")
    assert by_date(filled, "close_filled") == [None, 10.0, 10.0, 12.0]
    returns = by_date(px.daily_returns(filled), "daily_return")
    assert returns[:3] == [None, None, 0.0] and math.isclose(returns[3], 0.2, rel_tol=1e-12)


@pytest.mark.parametrize("n,train_w,test_w", [(100, 20, 20), (76, 1, 15), (75, 0, 15), (73, 0, 13)])
def test_split_and_window_counts(spark, n, train_w, test_w):
    rows = [("AAAA1", D0 + dt.timedelta(days=i), float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    split = ft.chronological_split(df)
    windows = ft.add_windows(split, F.array(F.col("close")), "close").filter(F.col("x").isNotNull())
    counts = {r["split"]: r["count"] for r in windows.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train_w and counts.get("test", 0) == test_w


def test_one_row_symbol_trains(spark):
    df = spark.createDataFrame([("AAAA1", D0, 1.0)], "symbol string, date date, close double")
    assert [r["split"] for r in ft.chronological_split(df).collect()] == ["train"]


def test_scaling_examples(spark):
    rows = [("A", D0 + dt.timedelta(days=i), v, s) for i, (v, s) in
            enumerate([(10.0, "train"), (20.0, "train"), (30.0, "train"), (40.0, "test")])]
    rows += [("B", D0 + dt.timedelta(days=i), v, s) for i, (v, s) in
             enumerate([(5.0, "train"), (5.0, "train"), (7.0, "test")])]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, split string")
    scaled = ft.minmax_transform(ft.with_train_bounds(df, ("close",)), ("close",), "_s")
    got = {(r["symbol"], r["date"]): r["close_s"] for r in scaled.collect()}
    assert [got[("A", D0 + dt.timedelta(days=i))] for i in range(4)] == [0.0, 0.5, 1.0, 1.5]
    assert [got[("B", D0 + dt.timedelta(days=i))] for i in range(3)] == [0.0, 0.0, 2.0]
    back = scaled.select(ft.unscale_value(F.col("close_s"), F.col("close__min"), F.col("close__max"))
                         .alias("c"), "close").collect()
    assert all(math.isclose(r["c"], r["close"], rel_tol=1e-12) for r in back)


def test_biased_forecast_metrics(spark):
    rows = [("A", D0 + dt.timedelta(days=i), a, p) for i, (a, p) in enumerate([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)])]
    rows += [("C", D0, 5.0, 5.0), ("C", D0 + dt.timedelta(days=1), 5.0, 5.0), ("S", D0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, prediction double")
    m = {r["symbol"]: r for r in ev.regression_metrics(df).collect()}
    assert (m["A"]["mae"], m["A"]["rmse"]) == (1.0, 1.0) and math.isclose(m["A"]["r2"], -0.5)
    assert m["C"]["r2"] == 1.0 and m["S"]["r2"] is None


def test_grades_and_rating(spark):
    df = spark.createDataFrame([("AB1", 0.95, 4.0), ("CD2", 0.25, 2.0), ("EF3", 0.86, 6.0),
                                ("GH4", 0.74, 8.0), ("NONE", None, 1.0)], "symbol string, r2 double, mae double")
    grades = {r["symbol"]: r["g"] for r in df.select("symbol", quality_grade("r2").alias("g")).collect()}
    assert grades == {"AB1": "Excellent", "CD2": "Needs improvement", "EF3": "Very good",
                      "GH4": "Good", "NONE": None}
    row = ev.overall_metrics(df.filter("r2 IS NOT NULL")).first()
    assert math.isclose(row["avg_r2"], 0.7, rel_tol=1e-12)
    assert df.select(overall_rating(F.lit(0.7)).alias("r")).first()["r"] == "GOOD"


def test_sentiment_examples(spark):
    # A small lexicon of our own, not a published one.
    lex = spark.createDataFrame([("good", 2.0), ("great", 3.0), ("strong", 2.5), ("weak", -2.0),
                                 ("risky", -1.0)], "token string, valence double")
    mods = spark.createDataFrame([("very", "booster"), ("not", "negator"), ("but", "contrast"),
                                  ("slightly", "dampener")], "token string, kind string")
    titles = ["good", "not good", "very good", "good!", "unchanged", "strong but risky", "GOOD news"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "article_id long, title string")
    got = {r["title"]: r["score"] for r in score_headlines(df, lex, mods).collect()}
    assert got["good"] == 0.4588 and got["not good"] == -0.357 and got["very good"] == 0.5095
    assert got["good!"] == 0.5093 and got["unchanged"] == 0.0
    s = 0.5 * 2.5 + 1.5 * -1.0
    assert got["strong but risky"] == round(s / math.sqrt(s * s + 15), 4)
    assert got["GOOD news"] == round(2.733 / math.sqrt(2.733 ** 2 + 15), 4)


def test_blank_titles_and_times(spark):
    titles = [None, "", "   ", "\t", " ", "　\n", " ok "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "article_id long, title string")
    assert [r["title"] for r in nw.drop_blank_titles(df).collect()] == [" ok "]
    prof = nw.title_quality_profile(df).first()
    assert (prof["total_rows"], prof["null_titles"], prof["empty_titles"], prof["blank_titles"],
            prof["kept_rows"]) == (7, 1, 1, 4, 1)
    texts = ["2017-02-28", "2017-02-28 13:45:00", "2017-02-28 13:45:00 UTC", "2017-02-30",
             "2021-07-04 25:61:00", "13/05/2015", "unknown", " 2017-02-28", "", None, "2016-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ts"] for r in df.select(parse_article_time("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2017, 2, 28) and got[1] == got[2] == dt.datetime(2017, 2, 28, 13, 45)
    assert got[3:10] == [None] * 7 and got[10] == dt.datetime(2016, 2, 29, 23, 59, 59)
