"""Model preparation and evaluation jobs over the price and headline tables.

All jobs share one plan: indicators over complete bars of the modelling
period, the broadcast join with the daily sentiment series, the
chronological split, scaling on training rows and the symbol flags. The
evaluation jobs use the previous-close forecast, which needs no training,
so their results are exact; the trained network uses the same operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import evaluation as ev
from tickwise.operators import features as ft
from tickwise.operators.indicators import technical_indicators
from tickwise.operators.prices import MODEL_END, MODEL_START, complete_bars
from tickwise.plans.headlines import daily_sentiment_series
from tickwise.session import checkpoint, scratch_path
from tickwise.sources.tables import read_prices, read_watchlist, watchlist_symbols

MODEL_LIST = 1
SCALED = [f"{f}_scaled" for f in ft.SCALED_FEATURES]


@dataclass
class Prepared:
    """The stages of model preparation, as lazy DataFrames."""
    symbols: list[str]
    indicators: DataFrame
    joined: DataFrame
    frame: DataFrame  # joined rows + row_idx, split, bounds, scaled features, flags


def prepare(spark: SparkSession, folder: str, daily: DataFrame | None = None,
            prices: DataFrame | None = None) -> Prepared:
    """All stages, over ``daily`` and ``prices`` or else the folder's own."""
    symbols = watchlist_symbols(read_watchlist(spark, folder), MODEL_LIST)
    indicators = technical_indicators(prices if prices is not None else read_prices(spark, folder))
    daily = daily if daily is not None else daily_sentiment_series(spark, folder)
    joined = ft.join_sentiment(indicators, daily)
    split = ft.chronological_split(joined)
    bounded = ft.with_train_bounds(split)
    scaled = ft.minmax_transform(bounded, suffix="_scaled")
    frame = ft.one_hot_symbol(scaled, symbols, index_col=None)
    return Prepared(symbols, indicators, joined, frame)


def _flags(p: Prepared) -> list[Column]:
    return [F.col(f"`{s}`") for s in p.symbols]


def _windows(p: Prepared) -> DataFrame:
    row = ft.feature_array(SCALED, p.symbols)
    return ft.add_windows(p.frame, row, target="close_scaled").filter(F.col("x").isNotNull())


def join_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows with the day's mean sentiment; trading days without news drop out."""
    return prepare(spark, folder).joined.select(
        "symbol", "date", "open", "high", "low", "close", "volume", "rsi", "macd", "signal_line",
        "sma_20", "upper_bollinger", "lower_bollinger", "sentiment_score_mean_day")


def join_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per symbol before and after the sentiment join."""
    p = prepare(spark, folder)
    return ft.join_retention(p.indicators, p.joined)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the first 80% of joined rows train and the rest test."""
    return ft.chronological_split(prepare(spark, folder).joined).select("symbol", "date", "row_idx", "split")


def minmax_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and feature, the range over training rows."""
    return ft.minmax_fit(ft.chronological_split(prepare(spark, folder).joined))


def minmax_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined row's features scaled with its symbol's training range."""
    return prepare(spark, folder).frame.select(
        "symbol", "date", "split", *[F.col(f"{f}_scaled").alias(f) for f in ft.SCALED_FEATURES])


def _unscaled_baseline(p: Prepared) -> DataFrame:
    """All rows; ``prediction`` is the scaled previous close turned back into a price."""
    pred = ev.previous_close_forecast(p.frame, "close_scaled", "p_scaled")
    return pred.withColumn(
        "prediction", ft.unscale_value(F.col("p_scaled"), F.col("close__min"), F.col("close__max")))


def minmax_inverse(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled previous-close predictions turned back into prices."""
    rows = _unscaled_baseline(prepare(spark, folder))
    return rows.filter("prediction is not null").select("symbol", "date", "prediction")


def one_hot_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 column per forecast symbol and the symbol's list index."""
    p = prepare(spark, folder)
    return ft.one_hot_symbol(p.joined, p.symbols).select("symbol", "date", *_flags(p), "symbol_index")


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered, unscaled 12-value feature vector of each joined row."""
    p = prepare(spark, folder)
    flagged = ft.one_hot_symbol(p.joined, p.symbols, index_col=None)
    return flagged.select("symbol", "date", ft.feature_array(ft.SCALED_FEATURES, p.symbols).alias("features"))


def build_features_frame(p: Prepared) -> DataFrame:
    return p.frame.select("symbol", "date", "split",
                          *[F.col(f"{f}_scaled").alias(f) for f in ft.SCALED_FEATURES], *_flags(p))


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows: scaled features, split label and flags; the scaler state is written."""
    p = prepare(spark, folder)
    # One computation feeds both outputs: the rows are checkpointed, then the
    # scaler table and the returned rows are read from the checkpoint.
    frame = checkpoint(p.frame)
    ft.minmax_fit(frame).write.parquet(scratch_path(spark, "scaler"))
    return build_features_frame(Prepared(p.symbols, p.indicators, p.joined, frame))


def train_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """For each training row after the first 60, the 60 earlier scaled rows and its scaled close."""
    w = _windows(prepare(spark, folder))
    return w.filter(F.col("split") == "train").select("symbol", "date", "x", "y")


def holdout_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One 60-row window per test row past the 60th, reaching back into training rows."""
    w = _windows(prepare(spark, folder))
    return w.filter(F.col("split") == "test").select("symbol", "date", "x", "y")


def pooled_windows(p: Prepared) -> DataFrame:
    return _windows(p).select("symbol", "date", "split", "x", "y")


def pool_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All symbols' training and hold-out windows in one table, duplicates kept."""
    return pooled_windows(prepare(spark, folder))


def sequence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples, steps and features per split."""
    return ft.sequence_counts(pooled_windows(prepare(spark, folder)))


def _baseline(p: Prepared) -> DataFrame:
    return ev.previous_close_forecast(p.frame, "close", "prediction")


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with the previous-close prediction of their symbol and date."""
    rows = _unscaled_baseline(prepare(spark, folder))
    return rows.filter("split = 'test'").select("symbol", "date", "close", "prediction")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R² per symbol of the previous-close forecast."""
    return ev.regression_metrics(attach_predictions(spark, folder))


def holdout_sentiment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of daily sentiment over each symbol's test rows."""
    return ev.holdout_sentiment_stats(prepare(spark, folder).frame)


def quality_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of each symbol's forecast by R²."""
    return ev.quality_grade(regression_metrics(spark, folder))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean R² and mean MAE across symbols."""
    return ev.overall_metrics(regression_metrics(spark, folder))


def overall_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The overall rating from the mean R²."""
    return ev.overall_rating(regression_metrics(spark, folder))


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """Actuals for all rows and previous-close predictions for test rows: the chart's data."""
    return _baseline(prepare(spark, folder)).select("symbol", "date", "split", "close", "prediction")


def baseline_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics, grade and test-period sentiment of the previous-close forecast."""
    return ev.graded_report(_baseline(prepare(spark, folder)).filter("split = 'test'"))


def preparation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per watchlist symbol: rows at each preparation stage and where it drops out."""
    p = prepare(spark, folder)
    listed = read_watchlist(spark, folder).select("symbol").distinct()
    bars = (complete_bars(read_prices(spark, folder), MODEL_START, MODEL_END, True)
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("bars")))
    ind = p.indicators.groupBy("symbol").agg(F.count(F.lit(1)).alias("indicator_rows"))
    is_train = F.col("split") == "train"
    windowed = F.col("row_idx") > ft.SEQUENCE_LENGTH
    joined = p.frame.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.count_if(is_train & windowed).alias("train_windows"),
        F.count_if(~is_train & windowed).alias("test_windows"))
    out = listed.join(bars, "symbol", "left").join(ind, "symbol", "left").join(joined, "symbol", "left")
    counts = ["bars", "indicator_rows", "joined_rows", "train_rows", "test_rows", "train_windows", "test_windows"]
    out = out.select("symbol", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    stage = (F.when(F.col("bars") == 0, F.lit("cleaning"))
             .when(F.col("indicator_rows") == 0, F.lit("indicators"))
             .when(F.col("joined_rows") == 0, F.lit("join")))
    return out.withColumn("skipped_at", stage)


def skipped_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist symbols that end up empty, with the stage where each drops out."""
    report = preparation_report(spark, folder)
    return report.filter(F.col("skipped_at").isNotNull()).select("symbol", F.col("skipped_at").alias("stage"))
