"""The delimited daily sentiment file: writer and strict reader.

The file holds one header line ``date<sep>sentiment_score_mean_day`` and
one line per day, the date as ``yyyy-MM-dd`` and the score as plain decimal
text (never scientific notation) that reads back to the same double. No
index column is written. Spark writes one file per partition of the
daily table, each with its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("sentiment_score_mean_day", T.DoubleType()),
])

_SCI = r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$"


def plain_decimal(c: str | Column) -> Column:
    """A double as plain decimal text with the same digits as Spark's shortest form.

    ``1.2345E-4`` becomes ``0.00012345``; text without an exponent is kept.
    The digits are unchanged, so the text parses back to the same double.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    sign = F.regexp_extract(text, _SCI, 1)
    whole = F.regexp_extract(text, _SCI, 2)
    frac = F.regexp_extract(text, _SCI, 3)
    exp = F.regexp_extract(text, _SCI, 4).cast("int")
    digits = F.regexp_replace(F.concat(whole, frac), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.length(whole) + exp
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(sign, digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    middle = F.concat(sign, F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    converted = F.when(point <= 0, small).when(point >= n, large).otherwise(middle)
    return F.when(text.rlike(_SCI), converted).otherwise(text)


def write_daily_sentiment(daily: DataFrame, path: str, sep: str = ",", mode: str = "error") -> str:
    """Write the daily table as delimited text with a header and no index."""
    out = daily.select(F.date_format("date", "yyyy-MM-dd").alias("date"),
                       plain_decimal("sentiment_score_mean_day").alias("sentiment_score_mean_day"))
    (out.write.mode(mode).option("header", True).option("sep", sep)
     .option("quoteAll", False).option("emptyValue", "").csv(path))
    return path


def scan_daily_sentiment(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read the daily file strictly: a malformed line fails the job.

    The header must name the two columns; a wrong field count, an
    unparsable date or score, or an empty field raises instead of yielding
    nulls or partial output.
    """
    df = (spark.read.schema(DAILY_SCHEMA)
          .option("header", True).option("sep", sep).option("mode", "FAILFAST")
          .option("enforceSchema", False).option("dateFormat", "yyyy-MM-dd")
          .csv(path))
    checked = {
        name: F.when(F.col(name).isNull(),
                     F.raise_error(F.lit(f"daily sentiment file {path}: empty {name} field")))
        .otherwise(F.col(name))
        for name in ("date", "sentiment_score_mean_day")
    }
    return df.withColumns(checked)
