"""Phrases of several words in headline scoring."""

from __future__ import annotations

import pytest

from tickwise.functions.phrases import BETWEEN_WORDS, join_phrases, phrase_pattern
from tickwise.functions.sentiment import tokens
from tickwise.operators.sentiment import score_headlines

# Made up for the test.
LEXICON = [("good", 2.0), ("bad", -2.0), ("death", -3.0), ("kiss", 1.5)]
MODIFIERS = [("very", "booster"), ("least", "negator"), ("not", "negator"), ("somewhat", "dampener")]
PHRASES = [("kind of", None, "dampener"), ("Kiss of Death", -1.5, None), ("at least", None, None), ("bad good", 0.5, None)]


def plain_join(words: list[str], phrases: set[tuple[str, ...]]) -> list[str]:
    """Left to right, the longest phrase at each place."""
    out, place = [], 0
    while place < len(words):
        size = max((len(p) for p in phrases if tuple(w.lower() for w in words[place:place + len(p)]) == p), default=1)
        out.append(BETWEEN_WORDS.join(words[place:place + size]))
        place += size
    return out


def test_phrases_become_tokens(spark):
    phrases = {("aa", "bb"), ("aa", "bb", "cc", "dd"), ("bb", "cc"), ("dd", "dd"), ("u.s", "a+b"), ("aa", "aa", "bb")}
    titles = ["aa bb cc", "AA bb cc dd", "aa aa bb bb cc", "dd dd dd", "dd dd dd dd", "xaa bb", "aa bbx", "u.s a+b uxs a+b",
              "", "cc", "aa bb aa bb", "aa bb cc dd dd dd", "aa aa aa bb"]
    rows = spark.createDataFrame([(t,) for t in titles], "title string")
    got = rows.select("title", join_phrases(tokens("title"), phrase_pattern(phrases)).alias("words")).collect()
    assert {r["title"]: r["words"] for r in got} == {t: plain_join(t.split(), phrases) for t in titles}


@pytest.mark.parametrize("max_inline", [50_000, 1])
def test_phrases_change_scores_as_their_single_word_counterparts_do(spark, max_inline):
    lexicon = spark.createDataFrame(LEXICON + [("doom", -1.5), ("meh", 0.5)], "token string, valence double")
    modifiers = spark.createDataFrame(MODIFIERS, "token string, kind string")
    phrases = spark.createDataFrame(PHRASES, "phrase string, valence double, kind string")

    def scores(titles, table):
        rows = spark.createDataFrame(list(enumerate(titles)), "id long, title string")
        scored = score_headlines(rows, lexicon, modifiers, max_inline=max_inline, phrases=table)
        return [r["score"] for r in scored.orderBy("id").collect()]

    written = ["kind of good news", "A kiss of death for banks", "at least good", "least good", "KISS OF DEATH for banks",
               "very bad good", "good", "no words here"]
    alike = ["somewhat good news", "doom for banks", "mostly good", "least good", "DOOM for banks", "very meh", "good", "no words here"]
    assert scores(written, phrases) == scores(alike, None)
    assert scores(written, phrases.limit(0)) == scores(written, None) != scores(written, phrases)


def test_a_phrase_of_one_word_is_refused(spark):
    rows = spark.createDataFrame([("good",)], "title string")
    words = spark.createDataFrame(LEXICON, "token string, valence double")
    kinds = spark.createDataFrame(MODIFIERS, "token string, kind string")
    with pytest.raises(ValueError, match="two words"):
        score_headlines(rows, words, kinds, phrases=spark.createDataFrame([("good", 1.0, None)], "phrase string, valence double, kind string"))
