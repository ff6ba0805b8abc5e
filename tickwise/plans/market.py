"""Price-side jobs: cleaning, calendar alignment, indicators and signals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import in_date_range
from tickwise.operators import indicators as ind
from tickwise.operators import peers
from tickwise.operators import prices as px
from tickwise.operators import volatility
from tickwise.operators.backtest import signal_backtest as _backtest
from tickwise.operators.parallel import partitions_for
from tickwise.session import checkpoint, scratch_path
from tickwise.sources.tables import read_prices, read_watchlist, watchlist_symbols

log = logging.getLogger(__name__)

# The list of the forecast's symbols in the watchlist table.
MODEL_LIST = 1


def drop_incomplete_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with all five values present, before indicators are computed."""
    return px.drop_incomplete_bars(read_prices(spark, folder))


def align_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol on every trading date of the technical period; missing closes null."""
    return px.align_calendar(read_prices(spark, folder)).select("symbol", "date", "close")


def forward_fill_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned closes with the last known close carried over gaps."""
    return px.forward_fill_closes(read_prices(spark, folder))


def price_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per symbol and field before and after forward filling."""
    return px.price_null_profile(read_prices(spark, folder))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Simple daily returns of forward-filled closes."""
    filled = px.forward_fill_closes(read_prices(spark, folder))
    return px.daily_returns(filled).select("symbol", "date", "close_filled", "daily_return")


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return px.complete_bars(read_prices(spark, folder)).select("symbol", "date", "close")


def price_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Close change from each symbol's previous complete bar."""
    return ind.price_diff(_bars(spark, folder))


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Close changes split into non-negative gains and losses."""
    return ind.gain_loss(ind.price_diff(_bars(spark, folder))).select(
        "symbol", "date", "diff", "gain", "loss")


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 20-bar moving average of close."""
    return ind.rolling_mean(_bars(spark, folder), "close", 20)


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 20-bar sample deviation of close."""
    return ind.rolling_std(_bars(spark, folder), "close", 20)


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar moving average with bands two sample deviations away."""
    return ind.bollinger_bands(_bars(spark, folder), "close", 20, 2.0)


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """14-bar RSI from plain means; first value on bar 15."""
    return ind.add_rsi(_bars(spark, folder), "close", 14, zero_seeded=False)


def rsi_zero_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """14-bar RSI where the missing first change counts as 0; first value on bar 14."""
    return ind.add_rsi(_bars(spark, folder), "close", 14, zero_seeded=True)


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive exponential averages of close, spans 12 and 26."""
    return ind.add_emas(_bars(spark, folder), "close", (12, 26))


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """MACD line and 9-span signal line."""
    return ind.add_macd(_bars(spark, folder), "close")


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast's indicator bundle, incomplete rows dropped."""
    return ind.technical_indicators(read_prices(spark, folder))


def technical_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned, filled closes with returns, bands, RSI and MACD; warm-up kept.

    The per-symbol count of missing closes before and after the fill is
    written as a table (one row per symbol) beside the checkpoints. The filled
    closes are computed once for both.
    """
    filled = checkpoint(px.forward_fill_closes(read_prices(spark, folder)))
    report = scratch_path(spark, "close-fill-report")
    ind.missing_close_report(filled).write.parquet(report)
    log.info("missing closes before and after the fill: %s", report)
    # Spark doesn't know that a symbol's checkpointed rows lie together, and would deal them out to few tasks.
    return ind.technical_analysis(filled.repartition(partitions_for(spark, filled.count()), "symbol"))


def close_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing closes per symbol on the aligned calendar, before and after the forward fill."""
    return ind.missing_close_report(px.forward_fill_closes(read_prices(spark, folder)))


def indicator_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Overbought/oversold, band and MACD labels per symbol-day."""
    return ind.indicator_signals(ind.technical_analysis(px.forward_fill_closes(read_prices(spark, folder))))


def signal_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with an RSI extreme or a close outside the bands."""
    return ind.signal_days(indicator_signals(spark, folder))


def signal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and signal, the return to the next bar: is the signal worth acting on?"""
    return ind.signal_outcomes(read_prices(spark, folder))


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, what trading on RSI, Bollinger or MACD signals would have earned, next to holding the stock."""
    return _backtest(technical_indicators(spark, folder))


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's volatility on its next trading day and the range its close should fall in."""
    return volatility.volatility_forecast(_bars(spark, folder))


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The five symbols that move most closely with each symbol: much the same bet."""
    return peers.correlated_peers(_bars(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span and size of each symbol's complete bars in the modelling period."""
    return px.series_coverage(read_prices(spark, folder))


def _model_symbols(spark: SparkSession, folder: str) -> list[str]:
    return watchlist_symbols(read_watchlist(spark, folder), MODEL_LIST)


def scan_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the forecast's symbols in the modelling period, NaN as null."""
    return px.scan_prices(read_prices(spark, folder), _model_symbols(spark, folder))


def price_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Closes of the forecast's symbols as a date-by-symbol matrix."""
    return px.price_matrix(read_prices(spark, folder), _model_symbols(spark, folder), "close")


def panel_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """The close matrix taken back into long (symbol, date, close) rows."""
    symbols = _model_symbols(spark, folder)
    wide = px.price_matrix(read_prices(spark, folder), symbols, "close")
    return px.panel_to_long(wide, symbols, "close")


def return_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns of filled closes as a date-by-symbol matrix for the forecast's symbols.

    Only the listed symbols are aligned and filled; the rows are the full
    technical calendar, so a listed symbol without bars is a column of nulls.
    """
    symbols = _model_symbols(spark, folder)
    prices = read_prices(spark, folder)
    calendar = prices.filter(in_date_range("date", px.MODEL_START, px.MODEL_END, False)).select("date").distinct()
    filled = px.forward_fill_closes(prices, symbols=symbols)
    returns = px.daily_returns(filled)
    wide = returns.groupBy("date").pivot("symbol", symbols).agg(F.first("daily_return"))
    out = calendar.join(wide, "date", "left")
    return out.select("date", *[F.col(f"`{s}`").cast("double").alias(s) for s in symbols])
