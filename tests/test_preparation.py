"""Model preparation and evaluation against a direct pandas recomputation.

The joined rows come from Spark (their parts are checked elsewhere); every
later step is recomputed here row by row in pandas and compared.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, spark_rows
from tickwise.operators.features import SCALED_FEATURES
from tickwise.plans import preparation as pr



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def base(spark, folder):
    p = pr.prepare(spark, folder)
    joined = p.joined.toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)
    out = []
    for sym, g in joined.groupby("symbol", sort=True):
        g = g.reset_index(drop=True).copy()
        n = len(g)
        t = math.ceil(0.8 * n)
        g["row_idx"] = np.arange(1, n + 1)
        g["split"] = np.where(g["row_idx"] <= t, "train", "test")
        for f in SCALED_FEATURES:
            tr = g.loc[g["split"] == "train", f].astype(float)
            lo, hi = tr.min(), tr.max()
            rng = hi - lo if hi != lo else 1.0
            g[f + "__min"], g[f + "__max"] = lo, hi
            g[f + "_s"] = (g[f].astype(float) - lo) / rng
        g["pred"] = np.where((g["split"] == "test") & (g["row_idx"] > 60), g["close"].shift(1), np.nan)
        out.append(g)
    return p, pd.concat(out, ignore_index=True)


def test_chronological_split(spark, folder, base):
    _, b = base
    got = spark_rows(pr.chronological_split(spark, folder), ["symbol", "date", "row_idx", "split"])
    want = [tuple(r) for r in b[["symbol", "date", "row_idx", "split"]].itertuples(index=False)]
    assert_same_rows(got, [(s, d, int(i), sp) for s, d, i, sp in want], 2)


def test_minmax_fit_and_transform(spark, folder, base):
    _, b = base
    got = spark_rows(pr.minmax_fit(spark, folder), ["symbol", "feature", "min", "max"])
    want = [(s, f, float(g[f + "__min"].iloc[0]), float(g[f + "__max"].iloc[0]))
            for s, g in b.groupby("symbol") for f in SCALED_FEATURES]
    assert_same_rows(got, want, 2)
    cols = ["symbol", "date", "split", *SCALED_FEATURES]
    got = spark_rows(pr.minmax_transform(spark, folder), cols)
    want = [(r["symbol"], r["date"], r["split"], *[float(r[f + "_s"]) for f in SCALED_FEATURES])
            for _, r in b.iterrows()]
    assert_same_rows(got, want, 2)


def test_sequences(spark, folder, base):
    p, b = base
    symbols = p.symbols
    counts = {r["split"]: r for r in pr.sequence_counts(spark, folder).collect()}
    n_train = sum(max(int((g["split"] == "train").sum()) - 60, 0) for _, g in b.groupby("symbol"))
    n_test = int(((b["split"] == "test") & (b["row_idx"] > 60)).sum())
    assert counts["train"]["samples"] == n_train
    assert counts["test"]["samples"] == n_test
    assert counts["train"]["steps"] == 60 and counts["train"]["features"] == 12
    # Check full windows of one symbol exactly.
    sym = symbols[0]
    g = b[b["symbol"] == sym].reset_index(drop=True)
    feats = np.column_stack([g[f + "_s"].to_numpy(float) for f in SCALED_FEATURES]
                            + [np.full(len(g), 1.0 if s == sym else 0.0) for s in symbols])
    rows = pr.holdout_sequences(spark, folder).filter(f"symbol = '{sym}'").collect()
    assert len(rows) == int(((g["split"] == "test") & (g["row_idx"] > 60)).sum())
    pos = {d: i for i, d in enumerate(g["date"])}
    for r in rows[:25]:
        j = pos[r["date"]]
        assert np.allclose(np.array(r["x"]), feats[j - 60:j], rtol=1e-12, atol=1e-12)
        assert math.isclose(r["y"], feats[j, 0], rel_tol=1e-12, abs_tol=1e-12)


def test_previous_close_evaluation(spark, folder, base):
    _, b = base
    got = spark_rows(pr.attach_predictions(spark, folder), ["symbol", "date", "close", "prediction"])
    test = b[b["split"] == "test"]
    want = [(r.symbol, r.date, float(r.close), None if np.isnan(r.pred) else float(r.pred))
            for r in test.itertuples()]
    assert_same_rows(got, want, 2, rel=1e-9, abs_=1e-9)
    metrics = {r["symbol"]: r for r in pr.baseline_forecast_metrics(spark, folder).collect()}
    for sym, g in test.groupby("symbol"):
        m = g.dropna(subset=["pred"])
        if m.empty:
            assert sym not in metrics
            continue
        e = m["pred"] - m["close"]
        sse = float((e * e).sum())
        sst = float(((m["close"] - m["close"].mean()) ** 2).sum())
        r2 = None if len(m) < 2 else (1.0 if sse == 0 else 0.0) if sst == 0 else 1 - sse / sst
        row = metrics[sym]
        assert row["n"] == len(m)
        assert math.isclose(row["mae"], float(e.abs().mean()), rel_tol=1e-9)
        assert math.isclose(row["rmse"], math.sqrt(float((e * e).mean())), rel_tol=1e-9)
        assert math.isclose(row["r2"], r2, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row["sentiment_mean"], float(g["sentiment_score_mean_day"].mean()), rel_tol=1e-9)
        assert math.isclose(row["sentiment_std"], float(g["sentiment_score_mean_day"].std()), rel_tol=1e-9)


def test_preparation_report_matches_counts(spark, folder, base):
    _, b = base
    report = {r["symbol"]: r for r in pr.preparation_report(spark, folder).collect()}
    for sym, g in b.groupby("symbol"):
        if sym not in report:
            continue
        r = report[sym]
        assert r["joined_rows"] == len(g)
        assert r["train_rows"] == int((g["split"] == "train").sum())
        assert r["test_windows"] == int(((g["split"] == "test") & (g["row_idx"] > 60)).sum())
        assert r["skipped_at"] is None
    skipped = {r["symbol"]: r["stage"] for r in pr.skipped_symbols(spark, folder).collect()}
    for sym, r in report.items():
        assert skipped.get(sym) == r["skipped_at"]
