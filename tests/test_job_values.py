"""Values of the jobs that join, restrict or reshape other jobs' results, recomputed in pandas."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root
from tickwise.operators.features import SCALED_FEATURES
from tickwise.operators.sentiment import score_headlines
from tickwise.plans import headlines, market, preparation
from tickwise.session import scratch_path

FIRST, LAST = dt.date(2010, 1, 1), dt.date(2024, 1, 9)
FIELDS = ["open", "high", "low", "close", "volume"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def listed(folder):
    rows = pd.read_parquet(os.path.join(folder, "watchlist.parquet"))
    return list(dict.fromkeys(rows[rows["list_id"] == 1].sort_values("position")["symbol"]))


@pytest.fixture(scope="module")
def daily(spark, folder):
    return headlines.daily_sentiment(spark, folder).toPandas()


@pytest.fixture(scope="module")
def indicators(spark, folder):
    return market.technical_indicators(spark, folder).toPandas()


@pytest.fixture(scope="module")
def joined(indicators, daily):
    days = daily[(daily["date"] >= FIRST) & (daily["date"] <= LAST)]
    return indicators.merge(days[["date", "sentiment_score_mean_day"]], on="date").sort_values(["symbol", "date"])


def rows_of(frame, columns):
    return [tuple(None if pd.isna(value) else value for value in row) for row in frame[columns].itertuples(index=False)]


def test_scanned_prices_keep_every_row_of_the_listed_symbols(spark, folder, listed):
    prices = pd.read_parquet(os.path.join(folder, "prices.parquet"))
    want = prices[prices["symbol"].isin(listed) & (prices["date"] >= FIRST) & (prices["date"] <= LAST)]
    columns = ["symbol", "date", *FIELDS]
    assert_same_rows(spark_rows(market.scan_prices(spark, folder), columns), rows_of(want, columns), 2)


def test_return_matrix_holds_the_returns_of_the_technical_analysis(spark, folder, listed):
    returns = market.technical_analysis(spark, folder).toPandas()
    want = returns.pivot(index="date", columns="symbol", values="daily_return").reindex(columns=listed).reset_index()
    got = market.return_matrix(spark, folder)
    assert got.columns == ["date", *listed]
    assert_same_rows(spark_rows(got, got.columns), rows_of(want, got.columns), 1)


def test_restricted_sentiment_and_its_coverage(spark, folder, daily):
    inside = daily[(daily["date"] >= FIRST) & (daily["date"] <= LAST)]
    columns = ["date", "sentiment_score_mean_day"]
    assert_same_rows(spark_rows(headlines.filter_date_range(spark, folder), columns), rows_of(inside, columns), 1)
    assert tuple(headlines.sentiment_coverage(spark, folder).first()) == (
        daily["date"].min(), daily["date"].max(), len(daily), inside["date"].min(), inside["date"].max(), len(inside))


def test_joined_rows_and_how_many_are_left(spark, folder, indicators, joined):
    got = preparation.join_sentiment(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), rows_of(joined, got.columns), 2)
    before, after = (frame.groupby("symbol").size() for frame in (indicators, joined))
    want = {(symbol, n, after.get(symbol, 0)) for symbol, n in before.items()}
    assert set(map(tuple, preparation.join_retention(spark, folder).collect())) == want


def test_flags_and_feature_vectors(spark, folder, joined, listed):
    flagged = joined.assign(**{name: (joined["symbol"] == name).astype(int) for name in listed})
    flagged["symbol_index"] = [listed.index(name) if name in listed else None for name in joined["symbol"]]
    got = preparation.one_hot_symbol(spark, folder)
    assert got.columns == ["symbol", "date", *listed, "symbol_index"]
    assert_same_rows(spark_rows(got, got.columns), rows_of(flagged, got.columns), 2)
    vectors = {(r.symbol, r.date): r.features for r in preparation.feature_vectors(spark, folder).collect()}
    want = {(r["symbol"], r["date"]): [r[name] for name in (*SCALED_FEATURES, *listed)] for _, r in flagged.iterrows()}
    assert vectors.keys() == want.keys()
    assert all(np.allclose(vectors[key], np.array(want[key], float), rtol=1e-9, atol=1e-9) for key in want)


@pytest.fixture(scope="module")
def built(joined, listed):
    """Split, scaled and flagged rows."""
    parts = []
    for symbol, rows in joined.groupby("symbol"):
        rows = rows.reset_index(drop=True).assign(row=range(1, len(rows) + 1))
        train = rows["row"] <= np.ceil(0.8 * len(rows))
        rows["split"] = np.where(train, "train", "test")
        rows["actual"] = rows["close"]
        rows["prediction"] = rows["close"].shift(1).where(~train & (rows["row"] > 60))
        for name in SCALED_FEATURES:
            low, high = rows.loc[train, name].min(), rows.loc[train, name].max()
            rows[name] = (rows[name] - low) / ((high - low) or 1)
        parts.append(rows.assign(**{name: int(symbol == name) for name in listed}))
    return pd.concat(parts)


def test_built_features_and_the_written_scaler(spark, folder, built, joined, monkeypatch):
    written = []
    monkeypatch.setattr(preparation, "scratch_path",
                        lambda *args: written.append(scratch_path(*args)) or written[-1])
    got = preparation.build_features(spark, folder)
    assert_same_rows(spark_rows(got, got.columns), rows_of(built, got.columns), 2)
    scaler = {(r.symbol, r.feature): (r["min"], r["max"]) for r in spark.read.parquet(written[0]).collect()}
    train = joined.merge(built[["symbol", "date", "split"]], on=["symbol", "date"]).query("split == 'train'")
    for name in SCALED_FEATURES:
        for symbol, values in train.groupby("symbol")[name]:
            assert scaler[symbol, name] == pytest.approx((values.min(), values.max()))


def test_forecast_series(spark, folder, built):
    got = preparation.forecast_series(spark, folder)
    want = built.drop(columns="close").rename(columns={"actual": "close"})
    assert_same_rows(spark_rows(got, got.columns), rows_of(want, got.columns), 2)


def test_training_windows(spark, folder, built, listed):
    found = {(r.symbol, r.date): r for r in preparation.train_sequences(spark, folder).collect()}
    count = 0
    for symbol, rows in built[built["split"] == "train"].groupby("symbol"):
        values = rows[[*SCALED_FEATURES, *listed]].to_numpy(float)
        for at in range(60, len(rows)):
            got = found[symbol, rows["date"].iloc[at]]
            assert np.allclose(got.x, values[at - 60:at], atol=1e-9) and got.y == pytest.approx(values[at, 0], abs=1e-9)
            count += 1
    assert len(found) == count > 0


def test_skipped_symbols(spark, folder, indicators, joined):
    prices = pd.read_parquet(os.path.join(folder, "prices.parquet")).dropna(subset=FIELDS)
    complete = prices[(prices["date"] >= FIRST) & (prices["date"] <= LAST)]
    names = set(pd.read_parquet(os.path.join(folder, "watchlist.parquet"))["symbol"])
    stages = (("cleaning", complete), ("indicators", indicators), ("join", joined))
    want = {}
    for stage, rows in stages:
        want.update({name: stage for name in names - set(rows["symbol"]) - want.keys()})
    assert dict(map(tuple, preparation.skipped_symbols(spark, folder).collect())) == want


def test_a_large_lexicon_is_planned_quickly(spark):
    # Made-up words.
    words = spark.createDataFrame([(f"word{i}", i % 7 - 3.0) for i in range(8000)], "token string, valence double")
    kinds = spark.createDataFrame([("not", "negator")], "token string, kind string")
    titles = spark.createDataFrame([("word6 rises",), ("not word6",), ("word7999 word1", ), (None,)], "title string")
    score_headlines(titles, words, kinds).collect()
    started = time.monotonic()
    scores = [r.score for r in score_headlines(titles, words, kinds).collect()]
    assert time.monotonic() - started < 5
    assert scores == [round(v / np.sqrt(v * v + 15), 4) for v in (3.0, 3.0 * -0.74, (7999 % 7 - 3.0) - 2.0)] + [0.0]
