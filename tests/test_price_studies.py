"""Backtests, volatility, peers and price reactions, recomputed with plain loops."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from tickwise.operators import peers, prices, volatility
from tickwise.plans import headlines, market


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def bars(folder):
    rows = pd.read_parquet(os.path.join(folder, "prices.parquet"))
    rows = rows.dropna(subset=["symbol", "date", *prices.PRICE_FIELDS]).drop_duplicates(["symbol", "date"])
    rows = rows.sort_values(["symbol", "date"]).reset_index(drop=True)
    before = rows.groupby("symbol")["close"].shift(1)
    return rows.assign(previous_date=rows.groupby("symbol")["date"].shift(1),
                       change=rows["close"] / before.where(before != 0) - 1)


def traded(rows: pd.DataFrame, strategy: str) -> tuple:
    """One strategy played step by step with money and shares."""
    money, shares, trades, held, top, fall, order = 1.0, 0.0, 0, 0, 1.0, 0.0, None
    for r in rows.itertuples():
        held += shares > 0
        if order == "buy" and not shares:
            money, shares, trades = 0.0, money / r.close, trades + 1
        elif order == "sell" and shares:
            money, shares = shares * r.close, 0.0
        value = money + shares * r.close
        top = max(top, value)
        fall = max(fall, 1 - value / top)
        buy, sell = {"rsi": (r.rsi < 30, r.rsi > 70),
                     "bands": (r.close < r.lower_bollinger, r.close > r.upper_bollinger),
                     "macd": (r.macd > r.signal_line, r.macd < r.signal_line)}[strategy]
        order = "buy" if buy else "sell" if sell else None
    return trades, held, value - 1, rows["close"].iloc[-1] / rows["close"].iloc[0] - 1, fall


def test_signal_backtest(spark, folder):
    rows = market.technical_indicators(spark, folder).toPandas()
    rows = rows[rows["close"] > 0].sort_values(["symbol", "date"])
    got = {tuple(r[:2]): tuple(r[2:]) for r in market.signal_backtest(spark, folder).collect()}
    want = {(symbol, name): traded(g, name) for symbol, g in rows.groupby("symbol") for name in ("rsi", "bands", "macd")}
    assert got.keys() == want.keys() and any(w[0] for w in want.values())
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-11), key


def plain_likelihood(squares, a: float, b: float) -> tuple[float, float]:
    mean = s = sum(squares) / len(squares)
    total = 0.0
    for r2 in squares:
        total -= 0.5 * (math.log(s) + r2 / s)
        s = (1 - a - b) * mean + a * r2 + b * s
    return total, s


def test_volatility_forecast(spark, folder, bars):
    got = {r["symbol"]: r for r in market.volatility_forecast(spark, folder).collect()}
    series = {symbol: g for symbol, g in bars[bars["close"] > 0].groupby("symbol") if len(g) > 60 and g["close"].nunique() > 1}
    assert got.keys() == series.keys() and got
    for symbol, g in series.items():
        r, squares = got[symbol], np.diff(np.log(g["close"])) ** 2
        likelihood, variance = plain_likelihood(squares, r["alpha"], r["beta"])
        assert r["alpha"] >= 0 and r["beta"] >= 0 and r["alpha"] + r["beta"] <= 0.999 + 1e-12
        assert r["returns"] == len(squares) and r["last_date"] == g["date"].iloc[-1]
        assert r["log_likelihood"] == pytest.approx(likelihood, rel=1e-9)
        assert r["volatility"] == pytest.approx(variance ** 0.5, rel=1e-9)
        assert r["high"] == pytest.approx(r["last_close"] * math.exp(1.96 * r["volatility"]))
        assert r["low"] == pytest.approx(r["last_close"] * math.exp(-1.96 * r["volatility"]))


@pytest.mark.parametrize("seed", range(8))
def test_no_weights_are_much_likelier(seed):
    """Against a dense, even grid and random places, on made-up returns of very different kinds."""
    rng = np.random.default_rng(seed)
    size = (60, 300, 1500)[seed % 3]
    a, b = ((0.05, 0.94), (0.3, 0.2), (0.0, 0.0), (0.9, 0.05))[seed % 4]
    s, returns = 1.0, []
    for _ in range(size):
        returns.append(rng.standard_t(3 + seed) * s ** 0.5)
        s = min((1 - a - b) + a * returns[-1] ** 2 + b * s, 1e6)
    squares = np.array(returns) ** 2 * 1e-4
    *_, best, _ = volatility.fit_weights(squares)
    together = np.concatenate([np.linspace(0, 0.999, 120), 0.999 * rng.random(3000)])
    share = np.concatenate([np.linspace(0, 1, 120), rng.random(3000) ** 2])
    alpha = np.concatenate([np.outer(together[:120], share[:120]).ravel(), together[120:] * share[120:]])
    beta = np.concatenate([np.repeat(together[:120], 120), together[120:]]) - alpha
    dense = max(volatility.likelihoods(squares, x, y)[0].max()
                for x, y in zip(np.array_split(alpha, 20), np.array_split(beta, 20)))
    assert best >= dense - 0.01


def plain_peers(bars: pd.DataFrame, least: int) -> dict:
    series = {symbol: g.dropna(subset=["change"]).set_index("date")["change"] for symbol, g in bars.groupby("symbol")}
    out = {}
    for symbol, own in series.items():
        found = []
        for peer, other in series.items():
            both = pd.concat([own, other], axis=1, join="inner").to_numpy()
            if peer != symbol and len(both) >= least and (both.min(axis=0) < both.max(axis=0)).all():
                found.append((-round(np.corrcoef(both.T)[0, 1], 9), peer, len(both)))
        out.update({(symbol, rank): (peer, days, -value) for rank, (value, peer, days) in enumerate(sorted(found)[:5], 1)})
    return out


@pytest.mark.parametrize("block", [3, 500])
def test_correlated_peers(spark, folder, bars, block):
    rows = peers.correlated_peers(prices.complete_bars(spark.read.parquet(f"{folder}/prices.parquet")), block=block).collect()
    got, want = {(r["symbol"], r["rank"]): r for r in rows}, plain_peers(bars, 250)
    assert got.keys() == want.keys() and len(got) == len(rows) > 0
    for key, (peer, days, value) in want.items():
        assert (got[key]["peer"], got[key]["shared_days"]) == (peer, days)
        assert got[key]["correlation"] == pytest.approx(value, abs=1e-8)


def test_peers_with_ties_and_constant_returns(spark):
    """B and C are A at other prices; D doubles every day, so its return is constant."""
    rng = np.random.default_rng(5)
    closes = np.exp(np.cumsum(rng.normal(0, 0.1, 40)))
    series = {"A": closes, "B": closes * 4, "C": closes * 0.5, "D": 2.0 ** np.arange(40)}
    rows = [(symbol, dt.date(2020, 1, 1) + dt.timedelta(i), float(c)) for symbol, s in series.items() for i, c in enumerate(s)]
    frame = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = sorted(tuple(r)[:3] for r in peers.correlated_peers(frame, least_shared=30, block=2).collect())
    assert got == [("A", 1, "B"), ("A", 2, "C"), ("B", 1, "A"), ("B", 2, "C"), ("C", 1, "A"), ("C", 2, "B")]
    assert peers.correlated_peers(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def told(spark, folder):
    """Scored headlines with a symbol, from the library's own cleaning and scoring."""
    from tickwise.operators.sentiment import score_headlines, tagged_headlines
    from tickwise.sources import tables

    news = tagged_headlines(tables.read_news(spark, folder))
    return score_headlines(news, tables.read_lexicon(spark, folder), tables.read_modifiers(spark, folder)).toPandas()


def test_explain_price_moves(spark, folder, bars, told):
    news = {symbol: g for symbol, g in told.groupby("symbol")}
    want = {}
    for symbol, g in bars.groupby("symbol"):
        changes = g["change"].to_numpy()
        for place in range(20, len(g)):
            before, r = changes[place - 20:place], g.iloc[place]
            usual = 0 if np.ptp(before) == 0 else np.std(before, ddof=1)
            if not np.isnan(usual) and abs(r["change"]) > 3 * usual:
                own = news.get(symbol, told.head(0))
                own = own[(own["date"] > r["previous_date"]) & (own["date"] <= r["date"])]
                own = own.assign(order=-np.sign(r["change"]) * own["score"]).sort_values(["order", "ts", "article_id", "title"])
                want[symbol, r["date"]] = (r["change"], len(own), *(
                    (own["score"].mean(), own["title"].iloc[0]) if len(own) else (None, None)))
    got = {tuple(r[:2]): tuple(r[2:]) for r in headlines.explain_price_moves(spark, folder).collect()}
    assert got.keys() == want.keys() and any(w[1] for w in want.values())
    for key, (change, count, mood, title) in want.items():
        assert got[key][:2] == (pytest.approx(change), count) and got[key][3] == title
        assert got[key][2] == (None if mood is None else pytest.approx(mood, abs=1e-9))


def test_word_price_impact(spark, folder, bars, told):
    import regex

    series = {symbol: (g["date"].to_numpy("datetime64[D]"), g["close"].to_numpy()) for symbol, g in bars.groupby("symbol")}
    words, all_reactions = {}, []
    for r in told.itertuples():
        days, closes = series.get(r.symbol, (np.array([], "datetime64[D]"), None))
        place = np.searchsorted(days, np.datetime64(r.date), side="right")
        if not 0 < place < len(days) or closes[place - 1] == 0:
            continue
        reaction = closes[place] / closes[place - 1] - 1
        all_reactions.append(reaction)
        parts = [regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", part) for part in regex.split(r"[\s\x1c-\x1f]+", r.title)]
        for word in {part.lower() for part in parts if len(part) > 1}:
            words.setdefault(word, []).append(reaction)
    lexicon = pd.read_parquet(f"{folder}/lexicon.parquet").set_index("token")["valence"].to_dict()
    got = {r["word"]: tuple(r[1:]) for r in headlines.word_price_impact(spark, folder).collect()}
    assert got.keys() == words.keys() and got
    for word, seen in words.items():
        t = None
        if min(seen) < max(seen):
            t = pytest.approx((np.mean(seen) - np.mean(all_reactions)) * len(seen) ** 0.5 / np.std(seen, ddof=1), rel=1e-6, abs=1e-8)
        assert got[word] == (len(seen), pytest.approx(np.mean(seen), abs=1e-12), t, lexicon.get(word))


@pytest.mark.parametrize("days", [60, 63, 64, 65, 1000])
def test_likelihoods_in_blocks_equal_those_day_by_day(days):
    squares = np.random.default_rng(days).standard_normal(days) ** 2 * 1e-4
    alpha, beta = np.array([0.0, 0.1, 0.3]), np.array([0.5, 0.85, 0.0])
    variance, want = np.full(3, squares.mean()), np.zeros(3)
    for seen in squares:
        want -= 0.5 * (np.log(variance) + seen / variance)
        variance = (1 - alpha - beta) * squares.mean() + alpha * seen + beta * variance
    got, following = volatility.likelihoods(squares, alpha, beta)
    assert np.allclose(got, want, rtol=1e-12) and np.allclose(following, variance, rtol=1e-12)


def test_weights_that_make_no_difference_are_the_first_ones():
    # All returns are equal, so the variance is the same under all weights.
    assert volatility.fit_weights(np.full(500, 1e-4))[:2] == (0.0, volatility.MOST_WEIGHT)
