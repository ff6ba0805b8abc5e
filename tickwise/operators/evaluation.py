"""Forecast evaluation: pairing predictions with actuals by key, error
metrics per symbol, grades and the overall rating.

Predictions are matched to test rows by (symbol, date), never by running
position, so a symbol with a short history cannot shift another's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import overall_rating as _rating
from tickwise.functions.columns import quality_grade as _grade
from tickwise.operators.features import SEQUENCE_LENGTH
from tickwise.operators.prices import by_symbol


def previous_close_forecast(prepared: DataFrame, value: str = "close", out: str = "prediction",
                            length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The baseline forecast: each test row past the first ``length`` rows of
    its symbol is predicted by the symbol's previous row's value."""
    prev = F.lag(value).over(by_symbol())
    eligible = (F.col("split") == "test") & (F.col("row_idx") > length)
    return prepared.withColumn(out, F.when(eligible, prev))


def regression_metrics(paired: DataFrame, actual: str = "close", predicted: str = "prediction",
                       also: dict[str, Column] | None = None, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """n, MAE, RMSE and R² per symbol (or other ``keys``) over rows that have a prediction.

    ``R² = 1 - SSE / SST``; it may be negative. With constant actuals it is
    1 for an exact fit and 0 otherwise; with fewer than two rows it is null.
    One aggregation, planned with partial (map-side) aggregation. ``also`` names
    further aggregates, taken over all rows of the symbol.
    """
    also = also or {}
    e = F.col(predicted) - F.col(actual)
    stats = paired.groupBy(*keys).agg(
        F.count(predicted).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        F.var_pop(F.when(F.col(predicted).isNotNull(), F.col(actual))).alias("var_y"),
        *[value.alias(name) for name, value in also.items()]).filter("n > 0")
    sst = F.col("var_y") * F.col("n")
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / sst))
    return stats.select(*keys, "n", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"), *also)


def sentiment_stats(col: str = "sentiment_score_mean_day") -> dict[str, Column]:
    return {"sentiment_mean": F.avg(col), "sentiment_std": F.stddev_samp(col)}


def holdout_sentiment_stats(prepared: DataFrame, col: str = "sentiment_score_mean_day") -> DataFrame:
    """Mean and sample deviation of daily sentiment over each symbol's test rows."""
    test = prepared.filter(F.col("split") == "test")
    return test.groupBy("symbol").agg(*[value.alias(name) for name, value in sentiment_stats(col).items()])


def quality_grade(metrics: DataFrame) -> DataFrame:
    """Each symbol's R² and its grade."""
    return metrics.select("symbol", "r2", _grade("r2").alias("grade"))


def overall_metrics(metrics: DataFrame) -> DataFrame:
    """Unweighted mean of per-symbol R² (non-null values) and MAE; each symbol counts once."""
    return metrics.agg(F.avg("r2").alias("avg_r2"), F.avg("mae").alias("avg_mae"))


def overall_rating(metrics: DataFrame) -> DataFrame:
    """The mean R² and its rating."""
    return overall_metrics(metrics).select("avg_r2", _rating("avg_r2").alias("rating"))


def overall_summary(metrics: DataFrame) -> DataFrame:
    """Mean R², mean MAE and the overall rating in one row."""
    return overall_metrics(metrics).select("avg_r2", "avg_mae", _rating("avg_r2").alias("rating"))


def graded_report(test_rows: DataFrame) -> DataFrame:
    """Per symbol with predictions: n, MAE, RMSE, R², grade and test-period sentiment."""
    return regression_metrics(test_rows, also=sentiment_stats()).select(
        "symbol", "n", "mae", "rmse", "r2", _grade("r2").alias("grade"), "sentiment_mean", "sentiment_std")


def compare_forecasts(test_rows: DataFrame, predicted: str = "prediction", baseline: str = "baseline") -> DataFrame:
    """Metrics of two forecasts of the same rows, and whether the first has the smaller RMSE."""
    own = regression_metrics(test_rows, predicted=predicted)
    base = regression_metrics(test_rows, predicted=baseline).select(
        "symbol", *[F.col(c).alias(f"baseline_{c}") for c in ("mae", "rmse", "r2")])
    return own.join(base, "symbol").withColumn("beats_baseline", F.col("rmse") < F.col("baseline_rmse"))
