"""Scalar Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is neither Unicode white space nor one of the
# information-separator controls U+001C..U+001F; a title is usable when it
# contains at least one.
NON_BLANK_PATTERN = r"(?U)[^\s\x1c-\x1f]"
# Token separators for headline scoring: the same blank characters.
BLANK_RUN_PATTERN = r"(?U)[\s\x1c-\x1f]+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; everything else passes through."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_present(c: str | Column, floating: bool = True) -> Column:
    """True when a value is neither null nor (for doubles) NaN."""
    c = col_(c)
    if floating:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def has_text(c: str | Column) -> Column:
    """True for a title with at least one non-blank character; false for null."""
    return F.coalesce(col_(c).rlike(NON_BLANK_PATTERN), F.lit(False))


def trim_blanks(c: str | Column) -> Column:
    """Text without the blank characters at either end."""
    return F.regexp_replace(col_(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


# Publication times the feed writes: a date, a date and time, or a date and
# time followed by " UTC" (all UTC, 24-hour clock).
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?)?$"


def parse_article_time(c: str | Column) -> Column:
    """Feed time text to a UTC timestamp; anything unreadable becomes null.

    The layout is checked first, then the date and time are parsed with an
    explicit UTC offset, so the instant does not depend on the session zone
    and impossible dates or times (Feb 30, hour 24) come out null.
    """
    c = col_(c)
    date_part = F.substring(c, 1, 10)
    time_part = F.when(F.length(c) >= 19, F.substring(c, 12, 8)).otherwise(F.lit("00:00:00"))
    text = F.concat(date_part, F.lit(" "), time_part, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    valid = c.rlike(_TIME_TEXT) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(valid, parsed)


def article_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    ts = col_(ts)
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def gain(diff: str | Column) -> Column:
    """The positive part of a change; 0 for a fall; null stays null."""
    d = col_(diff)
    return F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))


def loss(diff: str | Column) -> Column:
    """The negated negative part of a change; 0 for a rise; null stays null."""
    d = col_(diff)
    return F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))


def quality_grade(r2: str | Column) -> Column:
    """Forecast grade from R²: the thresholds 0.9, 0.8 and 0.6."""
    r = col_(r2)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r >= 0.9, F.lit("Excellent"))
            .when(r >= 0.8, F.lit("Very good"))
            .when(r >= 0.6, F.lit("Good"))
            .otherwise(F.lit("Needs improvement")))


def overall_rating(avg_r2: str | Column) -> Column:
    """Overall rating from the mean R²: the thresholds 0.85, 0.75 and 0.65."""
    r = col_(avg_r2)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r >= 0.85, F.lit("OUTSTANDING"))
            .when(r >= 0.75, F.lit("VERY GOOD"))
            .when(r >= 0.65, F.lit("GOOD"))
            .otherwise(F.lit("NEEDS IMPROVEMENT")))


def date_lit(d: str | _dt.date) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def in_date_range(c: str | Column, start, end, end_inclusive: bool = True) -> Column:
    """``start <= c <= end`` (or ``< end``); a missing bound is open."""
    c = col_(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= date_lit(start))
    if end is not None:
        cond = cond & ((c <= date_lit(end)) if end_inclusive else (c < date_lit(end)))
    return cond
