"""Headlines next to the price moves that they came with or that followed them.

News also arrives on days without trading. Each bar therefore stands for a run of calendar days,
which become rows, so that headlines join by symbol and day instead of by a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.sentiment import tokens
from tickwise.operators.prices import by_symbol
from tickwise.operators.sentiment import score_headlines, tagged_headlines, ten_thousandths
from tickwise.session import checkpoint

# A move is this many standard deviations of the returns on the bars before it.
UNUSUAL = 3
BARS_BEFORE = 20


def large_moves(bars: DataFrame) -> DataFrame:
    """Bars whose return is unusual for their symbol: ``symbol, date, previous_date, daily_return``.

    Returns on all of the ``BARS_BEFORE`` bars before are needed to tell.
    """
    series = by_symbol()
    returns = bars.select(
        "symbol", "date", F.lag("date").over(series).alias("previous_date"),
        (F.try_divide(F.col("close"), F.lag("close").over(series)) - 1).alias("daily_return"))
    before = series.rowsBetween(-BARS_BEFORE, -1)
    # Equal returns have no deviation; the formula for it would leave rounding errors.
    flat = F.min("daily_return").over(before) == F.max("daily_return").over(before)
    usual = F.when(F.count("daily_return").over(before) == BARS_BEFORE,
                   F.when(flat, 0.0).otherwise(F.stddev_samp("daily_return").over(before)))
    return returns.withColumn("usual", usual).filter(F.abs("daily_return") > UNUSUAL * F.col("usual")).drop("usual")


def explain_moves(bars: DataFrame, news: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Each unusually large move with the number, mean score and most fitting title of its headlines.

    Headlines count from the day after the bar before up to the day of the move. The title is
    the best scored one of a rise and the worst scored one of a fall. Only headlines of such days are scored.
    """
    moves = large_moves(bars)
    days = moves.select("symbol", F.col("date").alias("move_date"), F.signum("daily_return").cast("long").alias("side"),
                        F.explode(F.sequence(F.date_add("previous_date", 1), F.col("date"))).alias("date"))
    told = tagged_headlines(news).select("symbol", "date", "ts", "article_id", "title").join(days, ["symbol", "date"])
    scored = score_headlines(told, lexicon, modifiers, few_partitions=False)
    score = ten_thousandths("score")
    fitting = F.min(F.struct((-F.col("side") * score).alias("order"), "ts", "article_id", "title"))
    found = scored.groupBy("symbol", F.col("move_date").alias("date")).agg(
        F.count("title").alias("headlines"), (F.sum(score) / (F.count("title") * 10_000)).alias("sentiment_mean"),
        fitting["title"].alias("top_title"))
    return moves.join(found, ["symbol", "date"], "left").select(
        "symbol", "date", "daily_return", F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"),
        "sentiment_mean", "top_title")


def next_reactions(bars: DataFrame) -> DataFrame:
    """Per symbol and calendar day, the change from the last close known by then to the next one.

    Days from the symbol's last bar on have no next close and no row.
    """
    series = by_symbol()
    spans = bars.select("symbol", "date", F.date_sub(F.lead("date").over(series), 1).alias("until"),
                        (F.try_divide(F.lead("close").over(series), F.col("close")) - 1).alias("reaction"))
    spans = spans.filter("reaction is not null")
    return spans.select("symbol", F.explode(F.sequence("date", "until")).alias("date"), "reaction")


def word_impact(bars: DataFrame, news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How prices reacted to headlines with each word, next to the word's valence in the lexicon.

    ``t_value`` tells how far a word's mean reaction lies from that of all headlines, in
    standard errors. It is null if all reactions to the word are equal. A word counts once for each headline.
    """
    told = tagged_headlines(news).select("symbol", "date", "title")
    reacted = told.join(next_reactions(bars), ["symbol", "date"])
    words = F.array_distinct(F.transform(tokens("title"), lambda word: F.lower(word)))
    # The empty entry stands for the headline itself; no token is empty.
    entries = reacted.select("reaction", F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
    # One row per word is kept, as the mean over all headlines is needed for each of them.
    stats = checkpoint(entries.groupBy("word").agg(
        F.count("reaction").alias("headlines"), F.avg("reaction").alias("mean_reaction"),
        F.when(F.min("reaction") < F.max("reaction"), F.stddev_samp("reaction")).alias("deviation")))
    overall = stats.filter("word = ''").select("mean_reaction").scalar()
    t_value = (F.col("mean_reaction") - overall) * F.sqrt("headlines") / F.col("deviation")
    valences = lexicon.select(F.col("token").alias("word"), "valence")
    return stats.filter("word <> ''").join(valences, "word", "left").select(
        "word", "headlines", "mean_reaction", t_value.alias("t_value"), "valence")
