"""Physical plans: built-in expressions in the hot paths, filters and columns pushed to the scan."""

from __future__ import annotations

from tickwise.plans import headlines, market


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, sf_dir):
    text = plan(headlines.score_headlines(spark, sf_dir))
    assert "Python" not in text and "ArrowEval" not in text
    assert "publisher" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_price_scan_pushes_symbols_and_dates(spark, sf_dir):
    text = plan(market.scan_prices(spark, sf_dir))
    pushed = text.split("PushedFilters:")[1].split("\n")[0]
    assert "In(symbol" in pushed and "date" in pushed


def test_indicator_windows_are_partitioned_by_symbol(spark, sf_dir):
    text = plan(market.rsi(spark, sf_dir))
    assert "Window" in text and "symbol" in text
    assert "SinglePartition" not in text
