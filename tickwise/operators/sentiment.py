"""Headline scoring against a lexicon table, and the daily mean.

The lexicon and the modifier list are dimension tables. When they are
small enough (checked while collecting them) they become part of the scoring
expression (``tickwise.functions.lookup``), so scoring is a narrow projection
without a join or a shuffle. A larger lexicon is joined instead: tokens are exploded with
their positions, joined to the lexicon and the modifiers, and regrouped per
headline, which shuffles the tokens once but never collects the lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import trim_blanks
from tickwise.functions.lookup import find_elements, sets_by_value
from tickwise.functions.phrases import BETWEEN_WORDS, join_phrases, phrase_pattern
from tickwise.functions.sentiment import score_columns, tokens
from tickwise.operators.news import drop_blank_titles, with_article_day, with_article_time
from tickwise.operators.parallel import spread
from tickwise.operators.prices import by_symbol

# Largest lexicon (or modifier list) that becomes part of the expression.
MAX_INLINE_ENTRIES = 50_000
# Phrases are one pattern that is tried at every word.
MAX_PHRASES = 2_000


def score_headlines(headlines: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    text_col: str = "title", out: str = "score",
                    max_inline: int = MAX_INLINE_ENTRIES, few_partitions: bool = True,
                    phrases: DataFrame | None = None) -> DataFrame:
    """Adds the compound sentiment score of ``text_col`` in [-1, 1].

    ``phrases`` (phrase, valence, kind) lists idioms and modifiers of several words, such as "kind of".
    A phrase counts as one token with its own valence or kind; its words no longer count. With
    neither it is neutral, which keeps "at least" from negating as "least" may do.

    Scoring is per-row CPU work, so an input with fewer partitions than
    cores is spread first (see ``spread``); large inputs are left as they are.
    Turn ``few_partitions`` off for an input that a join has dealt out already.
    """
    if few_partitions and not headlines.isStreaming:
        headlines = spread(headlines)
    pattern = None
    if phrases is not None:
        pattern, lexicon, modifiers = _with_phrases(phrases, lexicon, modifiers)
    lex = sets_by_value(lexicon, "token", "valence", max_inline)
    mods = sets_by_value(modifiers, "token", "kind", max_inline)
    if lex is not None and mods is not None:
        found = headlines.withColumn("__toks", _tokens(text_col, pattern))
        found = found.withColumn("__low", F.transform("__toks", lambda x: F.lower(x))).withColumns({
            "__vals": find_elements("__low", lex, "double"), "__kinds": find_elements("__low", mods, "string")})
        return score_columns(found, text_col, "__toks", "__vals", "__kinds", out).drop(
            "__toks", "__low", "__vals", "__kinds")
    return _score_by_join(headlines, lexicon, modifiers, text_col, out, pattern)


def _tokens(text: str, pattern: str | None) -> Column:
    return join_phrases(tokens(text), pattern) if pattern else tokens(text)


def _with_phrases(phrases: DataFrame, lexicon: DataFrame,
                  modifiers: DataFrame) -> tuple[str | None, DataFrame, DataFrame]:
    """The pattern of all phrases, and both word lists with the phrases in them as tokens."""
    words = F.transform(tokens("phrase"), lambda word: F.lower(word))
    rows = phrases.select(words.alias("words"), F.col("valence").cast("double"), "kind").limit(MAX_PHRASES + 1).collect()
    if len(rows) > MAX_PHRASES:
        raise ValueError(f"more than {MAX_PHRASES} phrases")
    if any(len(row["words"] or []) < 2 for row in rows):
        raise ValueError("a phrase needs at least two words of two characters or more")
    if not rows:
        return None, lexicon, modifiers
    # If a phrase repeats, its first row counts.
    known = {BETWEEN_WORDS.join(row["words"]): (row["valence"], row["kind"]) for row in reversed(rows)}
    table = phrases.sparkSession.createDataFrame(
        [(token, *values) for token, values in known.items()], "token string, valence double, kind string")
    return (phrase_pattern(row["words"] for row in rows),
            lexicon.select("token", "valence").unionByName(table.filter("valence is not null").select("token", "valence")),
            modifiers.select("token", "kind").unionByName(table.filter("kind is not null").select("token", "kind")))


def _score_by_join(headlines: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                   text_col: str, out: str, pattern: str | None) -> DataFrame:
    """Scoring for a lexicon too large to inline: explode, join, regroup.

    A score depends on the text alone, so each distinct text is scored once and joined back.
    """
    texts = headlines.select(F.col(text_col).alias("__text")).distinct()
    toks = texts.select("__text", F.posexplode(_tokens("__text", pattern)).alias("__pos", "__tok"))
    toks = toks.withColumn("__low", F.lower("__tok"))
    lex = lexicon.select(F.col("token").alias("__low"), F.col("valence").alias("__val"))
    mods = modifiers.select(F.col("token").alias("__low"), F.col("kind").alias("__kind"))
    tagged = toks.join(lex, "__low", "left").join(mods, "__low", "left")
    grouped = tagged.groupBy("__text").agg(F.array_sort(F.collect_list(
        F.struct("__pos", "__tok", "__val", "__kind"))).alias("__t"))
    joined = texts.join(grouped, "__text", "left")
    t = F.coalesce(F.col("__t"), F.array().cast(grouped.schema["__t"].dataType))
    joined = joined.withColumns({
        "__toks": F.transform(t, lambda x: x["__tok"]),
        "__vals": F.transform(t, lambda x: x["__val"]),
        "__kinds": F.transform(t, lambda x: x["__kind"]),
    })
    scored = score_columns(joined, "__text", "__toks", "__vals", "__kinds", out).select("__text", out)
    return headlines.join(scored, F.col(text_col).eqNullSafe(F.col("__text")), "left").drop("__text")


def ten_thousandths(score: str) -> Column:
    """Scores have four decimals. As whole numbers they add up to the same sum in any order."""
    return F.round(F.col(score) * 10_000).cast("long")


def daily_sentiment(scored: DataFrame, date_col: str = "date", score_col: str = "score",
                    counts: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean score per calendar day, and per ``by``; undated rows count nowhere.

    The mean is planned as a partial (map-side) sum and count, so a day with
    a burst of headlines is combined before the shuffle.
    """
    aggs = [(F.sum(ten_thousandths(score_col)) / (F.count(score_col) * 10_000)).alias("sentiment_score_mean_day")]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("headlines"))
    return scored.filter(F.col(date_col).isNotNull()).groupBy(*by, date_col).agg(*aggs)


def tagged_headlines(news: DataFrame) -> DataFrame:
    """Cleaned, dated headlines with a symbol. Tags count without outer white space, in upper case."""
    tag = F.upper(trim_blanks("symbol"))
    tagged = drop_blank_titles(news).withColumn("symbol", tag).filter("symbol <> ''")
    return with_article_day(with_article_time(tagged)).filter("date is not null")


def sentiment_by_symbol(news: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Mean score per tagged symbol and day."""
    return daily_sentiment(score_headlines(tagged_headlines(news), lexicon, modifiers), by=("symbol",))


def price_impact(daily: DataFrame, bars: DataFrame) -> DataFrame:
    """How a symbol's sentiment moves with its return on the same and on the next trading day.

    Correlations are null with fewer than two days or when either side is constant.
    """
    close = F.col("close")
    moves = bars.select(
        "symbol", "date",
        (F.try_divide(close, F.lag(close).over(by_symbol())) - 1).alias("same_day"),
        (F.try_divide(F.lead(close).over(by_symbol()), close) - 1).alias("next_day"))

    def correlation(move: str) -> Column:
        mood = F.when(F.col(move).isNotNull(), F.col("sentiment_score_mean_day"))
        varied = (F.min(mood) < F.max(mood)) & (F.min(move) < F.max(move))
        return F.when(varied, F.corr(mood, move)).alias(f"{move}_corr")

    return daily.join(moves, ["symbol", "date"]).groupBy("symbol").agg(
        F.count("date").alias("news_days"), correlation("same_day"), correlation("next_day"))


def scored_headlines(news: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Cleaned headlines with publication time, day and score (no cap)."""
    clean = drop_blank_titles(news.select("article_id", "date_raw", "title"))
    timed = with_article_day(with_article_time(clean))
    return score_headlines(timed, lexicon, modifiers)
