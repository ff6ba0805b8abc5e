"""Jobs that relate signals, news and forecasts to prices, recomputed in pandas."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from tickwise.operators import prices as px
from tickwise.plans import headlines, market


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def bars(folder):
    rows = pd.read_parquet(os.path.join(folder, "prices.parquet"))
    rows = rows.dropna(subset=["symbol", "date", *px.PRICE_FIELDS]).drop_duplicates(["symbol", "date"])
    rows = rows.sort_values(["symbol", "date"])
    close = rows.groupby("symbol")["close"]
    before, after = close.shift(1), close.shift(-1)
    return rows.assign(same=(rows["close"] / before.where(before != 0) - 1),
                       next=(after / rows["close"].where(rows["close"] != 0) - 1))


def test_signal_outcomes(spark, folder, bars):
    rows = market.technical_indicators(spark, folder).toPandas()
    period = bars[(bars["date"] >= dt.date(2010, 1, 1)) & (bars["date"] <= dt.date(2024, 1, 9))]
    after = period.groupby("symbol")["close"].shift(-1)
    returns = period.assign(next=after / period["close"].where(period["close"] != 0) - 1)
    rows = rows.merge(returns[["symbol", "date", "next"]], on=["symbol", "date"]).dropna(subset=["next"])
    given = {"overbought": rows.rsi > 70, "oversold": rows.rsi < 30,
             "above_bands": rows.close > rows.upper_bollinger, "below_bands": rows.close < rows.lower_bollinger,
             "macd_above": rows.macd > rows.signal_line, "macd_below": rows.macd < rows.signal_line}
    usual = rows.groupby("symbol")["next"].mean()
    want = {(symbol, name): (len(g), g["next"].mean(), (g["next"] > 0).mean(), usual[symbol])
            for name, when in given.items() for symbol, g in rows[when].groupby("symbol")}
    got = {(r[0], r[1]): tuple(r[2:]) for r in market.signal_outcomes(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-12)


@pytest.fixture(scope="module")
def moods(spark, folder):
    """Mean score per symbol and day from single headline scores, kept by title."""
    from tickwise.operators.news import with_article_day, with_article_time
    from tickwise.operators.sentiment import score_headlines
    from tickwise.sources import tables

    news = tables.read_news(spark, folder)
    scored = score_headlines(with_article_day(with_article_time(news)), tables.read_lexicon(spark, folder),
                             tables.read_modifiers(spark, folder)).select("symbol", "date", "title", "score")
    rows = scored.toPandas().dropna(subset=["symbol", "date", "title"])
    rows = rows[rows["title"].str.strip() != ""]
    rows["symbol"] = rows["symbol"].str.strip().str.upper()
    return rows[rows["symbol"] != ""].groupby(["symbol", "date"])["score"].mean()


def test_sentiment_by_symbol(spark, folder, moods):
    got = {(r[0], r[1]): r[2] for r in headlines.sentiment_by_symbol(spark, folder).collect()}
    assert got and got == pytest.approx(moods.to_dict(), abs=1e-9)


def test_sentiment_price_impact(spark, folder, moods, bars):
    joined = bars.merge(moods.rename("mood").reset_index(), on=["symbol", "date"])
    got = {r["symbol"]: r for r in headlines.sentiment_price_impact(spark, folder).collect()}
    assert got.keys() == set(joined["symbol"])
    for symbol, g in joined.groupby("symbol"):
        assert got[symbol]["news_days"] == len(g)
        for side in ("same", "next"):
            pairs = g[["mood", side]].dropna()
            value = got[symbol][f"{side}_day_corr"]
            if len(pairs) < 2 or (pairs.nunique() == 1).any():
                assert value is None
            else:
                assert value == pytest.approx(np.corrcoef(pairs["mood"], pairs[side])[0, 1], abs=1e-6)


def test_matrix_of_a_symbol_with_a_dot(spark):
    rows = [("AB.C1", dt.date(2020, 1, 2), 3.0), ("ABCD1", dt.date(2020, 1, 3), 4.0)]
    prices = spark.createDataFrame(rows, "symbol string, date date, close double")
    wide = px.price_matrix(prices, ["AB.C1", "ABCD1"])
    assert sorted(map(tuple, wide.collect())) == [(rows[0][1], 3.0, None), (rows[1][1], None, 4.0)]
    assert sorted(map(tuple, px.panel_to_long(wide, ["AB.C1", "ABCD1"]).collect())) == rows
