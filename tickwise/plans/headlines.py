"""Headline-side jobs: cleaning, times, ordering, scoring and daily sentiment."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import news as nw
from tickwise.operators import prices as px
from tickwise.operators import reactions
from tickwise.operators.sentiment import daily_sentiment as _daily_mean
from tickwise.operators.sentiment import price_impact
from tickwise.operators.sentiment import score_headlines as _score
from tickwise.operators.sentiment import sentiment_by_symbol as _by_symbol
from tickwise.session import scratch_path
from tickwise.sources.daily_file import scan_daily_sentiment as _scan_daily
from tickwise.sources.daily_file import write_daily_sentiment as _write_daily
from tickwise.sources.tables import read_lexicon, read_modifiers, read_news, read_prices

log = logging.getLogger(__name__)

HEADLINE_COLUMNS = ("article_id", "date_raw", "title")


def _headline_table(spark: SparkSession, folder: str) -> DataFrame:
    """The news table projected to id, time text and title; fails clearly on a missing column."""
    news = read_news(spark, folder)
    missing = [c for c in HEADLINE_COLUMNS if c not in news.columns]
    if missing:
        raise ValueError(f"news table lacks column(s): {', '.join(missing)}")
    return news.select(*HEADLINE_COLUMNS)


def _clean_timed(spark: SparkSession, folder: str) -> DataFrame:
    return nw.with_article_time(nw.drop_blank_titles(_headline_table(spark, folder)))


def drop_blank_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines whose title has a non-blank character, untrimmed."""
    return nw.drop_blank_titles(_headline_table(spark, folder))


def title_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before cleaning, null/empty/blank titles and rows kept."""
    return nw.title_quality_profile(_headline_table(spark, folder))


def parse_article_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each headline's publication time text as a UTC timestamp (null when unreadable)."""
    return nw.with_article_time(_headline_table(spark, folder)).select("article_id", "date_raw", "ts")


def article_day(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC calendar day of each headline's publication time."""
    timed = nw.with_article_time(_headline_table(spark, folder))
    return nw.with_article_day(timed).select("article_id", "ts", "date")


def sort_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """All cleaned headlines with their place in newest-first order."""
    return nw.sort_newest_first(_clean_timed(spark, folder))


def latest_headlines(spark: SparkSession, folder: str, n: int = nw.DEFAULT_CAP) -> DataFrame:
    """The newest n cleaned headlines (the cap applied before scoring)."""
    return nw.latest_n(_clean_timed(spark, folder), n).select("article_id", "ts", "title")


def preview_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest cleaned headlines, numbered."""
    top = nw.preview(_clean_timed(spark, folder).select("article_id", "ts", "title"), n=5)
    return top.select("position", "article_id", "ts", "title")


def score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Compound sentiment score of each cleaned headline."""
    clean = nw.drop_blank_titles(_headline_table(spark, folder))
    scored = _score(clean, read_lexicon(spark, folder), read_modifiers(spark, folder))
    return scored.select("article_id", "score")


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean headline score per UTC day over all cleaned, dated headlines (no cap)."""
    timed = nw.with_article_day(_clean_timed(spark, folder))
    scored = _score(timed, read_lexicon(spark, folder), read_modifiers(spark, folder))
    return _daily_mean(scored)


def sentiment_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Mean headline score per tagged symbol and UTC day."""
    return _by_symbol(read_news(spark, folder).select(*HEADLINE_COLUMNS, "symbol"),
                      read_lexicon(spark, folder), read_modifiers(spark, folder))


def sentiment_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how the mood of its own news moves with its same-day and next-day return."""
    return price_impact(sentiment_by_symbol(spark, folder), px.complete_bars(read_prices(spark, folder)))


def explain_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's unusually large daily moves and the headlines that came with them."""
    return reactions.explain_moves(
        px.complete_bars(read_prices(spark, folder)), read_news(spark, folder).select(*HEADLINE_COLUMNS, "symbol"),
        read_lexicon(spark, folder), read_modifiers(spark, folder))


def word_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Which headline words come before gains or losses, to check the lexicon against the market."""
    return reactions.word_impact(
        px.complete_bars(read_prices(spark, folder)), read_news(spark, folder).select(*HEADLINE_COLUMNS, "symbol"),
        read_lexicon(spark, folder))


@dataclass
class DailySentimentRun:
    """What the headline pipeline produces: the daily table, where it was
    written, and the title audit taken before cleaning (only if it was written)."""
    daily: DataFrame
    path: str | None
    quality: dict[str, int] | None


def run_news_to_daily_sentiment(news: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                                out_path: str | None = None, sep: str = ",",
                                n: int | None = None) -> DailySentimentRun:
    """Raw headlines to one mean sentiment score per day, written as a delimited file.

    Steps: audit titles; drop blank titles; parse times; score; average per UTC day;
    write with a header. With ``n``, only the newest n headlines count (undated rows last).
    The audit is observed while the file is written, so the headlines are read once.
    """
    headlines = news.select(*HEADLINE_COLUMNS)
    audit = None
    if out_path is not None and n is None:
        audit = Observation("titles")
        headlines = headlines.observe(audit, *nw.title_counts())
    clean = nw.with_article_time(nw.drop_blank_titles(headlines))
    kept = clean if n is None else nw.latest_n(clean, n)
    scored = _score(nw.with_article_day(kept), lexicon, modifiers)
    daily = _daily_mean(scored)
    quality = None
    if out_path is not None:
        _write_daily(daily, out_path, sep)
        # The cut to the newest n reads the headlines more than once, so its audit is a query of its own.
        quality = audit.get if audit else nw.title_quality_profile(headlines).first().asDict()
        daily = _scan_daily(news.sparkSession, out_path, sep)
    return DailySentimentRun(daily=daily, path=out_path, quality=quality)


def _daily_run(spark: SparkSession, folder: str, sep: str = ",") -> DailySentimentRun:
    out = scratch_path(spark, "daily-sentiment")
    run = run_news_to_daily_sentiment(_headline_table(spark, folder), read_lexicon(spark, folder),
                                      read_modifiers(spark, folder), out, sep)
    log.info("title audit: %s", run.quality)
    return run


def news_to_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The headline pipeline's daily table, as written to and read back from its file."""
    return _daily_run(spark, folder).daily


def write_daily_sentiment(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Write the daily table as delimited text and return the folder read back."""
    run = _daily_run(spark, folder, sep)
    return _scan_daily(spark, run.path, sep)


def write_daily_sentiment_semicolon(spark: SparkSession, folder: str) -> DataFrame:
    """The same round trip with ';' as separator."""
    return write_daily_sentiment(spark, folder, ";")


def scan_daily_sentiment(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read the written daily file strictly into typed rows."""
    run = _daily_run(spark, folder, sep)
    return _scan_daily(spark, run.path, sep)


def daily_sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    """The daily series as the forecast consumes it (not written to a file)."""
    return run_news_to_daily_sentiment(_headline_table(spark, folder), read_lexicon(spark, folder),
                                       read_modifiers(spark, folder)).daily


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """The daily series restricted to the modelling period, both ends included."""
    return px.filter_date_range(daily_sentiment_series(spark, folder))


def sentiment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span and size of the daily series before and after restricting it to the period."""
    daily = daily_sentiment_series(spark, folder)
    in_range = px.in_date_range("date", px.MODEL_START, px.MODEL_END, True)
    return daily.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.min(F.when(in_range, F.col("date"))).alias("first_in_range"),
        F.max(F.when(in_range, F.col("date"))).alias("last_in_range"),
        F.count_if(in_range).alias("days_in_range"))
