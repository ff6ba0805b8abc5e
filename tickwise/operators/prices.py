"""Price-bar cleaning, calendar alignment, filling and reshaping.

Partitioning: every per-symbol computation runs on a hash partitioning by
``symbol``. After repeated bars are removed a symbol has at most one row
per trading day, so a symbol's partition is bounded by the calendar, not
by the data volume; copies are collapsed by a partial (map-side)
aggregation before any shuffle, or by the tasks they are dealt out to, so
a burst of copies never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import in_date_range, is_present, nan_to_null
from tickwise.operators.parallel import partitions_for

PRICE_FIELDS = ("open", "high", "low", "close", "volume")
FLOAT_FIELDS = ("open", "high", "low", "close")
BAR_COLUMNS = ("symbol", "date") + PRICE_FIELDS

# The modelling period of the forecast (both ends included) and the
# technical-analysis period (end excluded).
MODEL_START = "2010-01-01"
MODEL_END = "2024-01-09"

# Tasks that share the copies of one bar.
COPY_TASKS = 32


def by_symbol(order: str = "date") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def bar_is_complete() -> F.Column:
    """All five bar values present; doubles also not NaN."""
    cond = F.lit(True)
    for f in FLOAT_FIELDS:
        cond = cond & is_present(f)
    return cond & F.col("volume").isNotNull()


def drop_incomplete_bars(prices: DataFrame) -> DataFrame:
    """Rows whose open, high, low, close and volume are all present.

    Kept rows are unchanged and repeated rows stay repeated.
    """
    return prices.select(*BAR_COLUMNS).filter(bar_is_complete())


def dedupe_bars(df: DataFrame) -> DataFrame:
    """One row per (symbol, date); rows sharing the key are copies.

    ``dropDuplicates`` plans a partial aggregate before its shuffle, so
    copies are removed inside each map task first.
    """
    return df.dropDuplicates(["symbol", "date"])


def complete_bars(prices: DataFrame, start=None, end=None, end_inclusive: bool = True) -> DataFrame:
    """Complete bars, each (symbol, date) once, optionally within a date range.

    The range filter sits below the de-duplication so it reaches the scan.
    """
    df = prices.select(*BAR_COLUMNS).filter(in_date_range("date", start, end, end_inclusive))
    return dedupe_bars(df.filter(bar_is_complete()))


def filter_date_range(df: DataFrame, start=MODEL_START, end=MODEL_END, col: str = "date",
                      end_inclusive: bool = True) -> DataFrame:
    """Rows whose date lies in the range; both ends included by default."""
    return df.filter(in_date_range(col, start, end, end_inclusive))


def scan_prices(prices: DataFrame, symbols: list[str], start=MODEL_START, end=MODEL_END,
                end_inclusive: bool = True) -> DataFrame:
    """Bars of the listed symbols in a date range, NaN turned into null.

    The symbol list and dates become Parquet filters (``PushedFilters``).
    """
    df = prices.filter(F.col("symbol").isin(list(symbols)) & in_date_range("date", start, end, end_inclusive))
    return df.select("symbol", "date", *[nan_to_null(f).alias(f) for f in FLOAT_FIELDS], "volume")


def calendar_dates(df: DataFrame) -> DataFrame:
    """One row with the distinct dates of ``df`` as an array: at most one entry per day of the range."""
    return df.agg(F.collect_set("date").alias("dates"))


def align_calendar(prices: DataFrame, fields=("close",), start=MODEL_START, end=MODEL_END,
                   end_inclusive: bool = False, symbols: list[str] | None = None) -> DataFrame:
    """One row per symbol and calendar date, with missing values as null.

    The calendar is the set of dates of the in-range rows; each symbol with
    an in-range row gets all of them. Copies of a bar collapse first, after the
    rows are dealt out evenly, as one task may scan millions of them. The
    symbols are then dealt out to as many partitions as the size of the
    result asks for, and each partition makes the days of its own symbols.
    The result stays partitioned by symbol, so windows over it need no
    exchange. With ``symbols`` only those symbols get rows; the calendar
    still comes from every symbol.
    """
    in_range = prices.filter(in_date_range("date", start, end, end_inclusive))
    dates = calendar_dates(in_range).scalar()
    if symbols is not None:
        in_range = in_range.filter(F.col("symbol").isin(list(symbols)))
    values = in_range.select(
        "symbol", "date",
        *[(nan_to_null(f) if f in FLOAT_FIELDS else F.col(f)).alias(f) for f in fields])
    # One row without a date stands for all days of its symbol.
    all_days = in_range.select("symbol").distinct().select(
        "symbol", *[F.lit(None).cast(values.schema[c].dataType).alias(c) for c in ("date", *fields)])
    largest = [F.max(f).alias(f) for f in fields]
    rows, size = in_range.agg(
        F.count("*"), F.approx_count_distinct("symbol") * F.approx_count_distinct("date")).first()
    spark = prices.sparkSession
    # Many copies of one bar go to several tasks, and each passes one on.
    bars = (values.withColumn("deal", F.monotonically_increasing_id() % COPY_TASKS)
            .repartition(partitions_for(spark, rows), "symbol", "date", "deal")
            .groupBy("symbol", "date", "deal").agg(*largest).drop("deal"))
    days = F.when(F.col("date").isNull(), dates).otherwise(F.array("date"))
    return (bars.unionByName(all_days).repartition(partitions_for(spark, size), "symbol")
            .select("symbol", F.explode(days).alias("date"), *fields)
            .groupBy("symbol", "date").agg(*largest))


def forward_fill(df: DataFrame, cols, suffix: str = "_filled") -> DataFrame:
    """Carry each symbol's last present value forward without limit.

    Values before the symbol's first present one stay null.
    """
    frame = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({f"{c}{suffix}": F.last(c, ignorenulls=True).over(frame) for c in cols})


def forward_fill_closes(prices: DataFrame, start=MODEL_START, end=MODEL_END,
                        end_inclusive: bool = False, symbols: list[str] | None = None) -> DataFrame:
    """Aligned closes plus ``close_filled``, the last present close at or before each date."""
    aligned = align_calendar(prices, ("close",), start, end, end_inclusive, symbols)
    return forward_fill(aligned, ["close"]).select("symbol", "date", "close", "close_filled")


def daily_returns(filled: DataFrame, col: str = "close_filled", out: str = "daily_return") -> DataFrame:
    """``c / previous c - 1`` per symbol; null on the first row, a null or a zero divisor."""
    prev = F.lag(col).over(by_symbol())
    return filled.withColumn(out, F.try_divide(F.col(col), prev) - F.lit(1.0))


def price_null_profile(prices: DataFrame, start=MODEL_START, end=MODEL_END,
                       end_inclusive: bool = False) -> DataFrame:
    """Missing values per symbol and field on the aligned grid, before and after filling."""
    aligned = align_calendar(prices, PRICE_FIELDS, start, end, end_inclusive)
    filled = forward_fill(aligned, PRICE_FIELDS)
    counts = filled.groupBy("symbol").agg(*[
        agg for f in PRICE_FIELDS for agg in (
            F.count_if(F.col(f).isNull()).alias(f"{f}__missing"),
            F.count_if(F.col(f"{f}_filled").isNull()).alias(f"{f}__after"),
        )])
    stacked = counts.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__missing").alias("missing"),
                 F.col(f"{f}__after").alias("missing_after_fill"))
        for f in PRICE_FIELDS])))
    return stacked.withColumn("any_left", F.col("missing_after_fill") > 0)


def price_matrix(prices: DataFrame, symbols: list[str], field: str = "close") -> DataFrame:
    """One field as a date-by-symbol matrix for an explicit symbol list.

    The list is passed to ``pivot`` so no extra job discovers the values;
    copies collapse under ``max``.
    """
    value = nan_to_null(field) if field in FLOAT_FIELDS else F.col(field)
    listed = prices.filter(F.col("symbol").isin(list(symbols))).select("symbol", "date", value.alias("v"))
    wide = listed.groupBy("date").pivot("symbol", list(symbols)).agg(F.max("v"))
    return wide.select("date", *[F.col(f"`{s}`").cast("double").alias(s) for s in symbols])


def panel_to_long(wide: DataFrame, symbols: list[str], value: str = "close") -> DataFrame:
    """Cells of a date-by-symbol matrix back into (symbol, date, value) rows; nulls dropped."""
    long = wide.unpivot("date", [F.col(f"`{s}`") for s in symbols], "symbol", value)
    return long.filter(F.col(value).isNotNull()).select("symbol", "date", value)


def series_coverage(prices: DataFrame, start=MODEL_START, end=MODEL_END) -> DataFrame:
    """First date, last date and row count of each symbol's complete bars in the period."""
    bars = complete_bars(prices, start, end, True)
    return bars.groupBy("symbol").agg(F.min("date").alias("first_date"),
                                      F.max("date").alias("last_date"),
                                      F.count(F.lit(1)).alias("rows"))
