"""Lexicon-based, rule-adjusted headline sentiment as a Spark expression.

The scoring follows the rule-based method of Hutto and Gilbert (ICWSM 2014):

1. Tokens are the title split on white space, each stripped of
   non-alphanumeric characters at both ends; tokens under two characters
   are dropped; lexicon and modifier look-ups use the lower-cased token.
2. A lexicon token starts at its valence ``v``. If it is written in
   capitals while another token has lower-case letters, ``|v|`` grows by
   ``CAPS_BOOST``.
3. For each of the three preceding tokens (distance d = 1, 2, 3, in turn)
   a booster moves ``v`` away from zero by ``MODIFIER_STEP * f(d)``, a
   dampener moves it toward (and possibly past) zero by the same amount,
   with the direction taken from ``v``'s current sign (0 counts as
   positive); then a negator at that distance multiplies ``v`` by
   ``NEGATION``.
4. Values before the first contrast word are multiplied by
   ``BEFORE_CONTRAST``, values after it by ``AFTER_CONTRAST``.
5. The values are summed to ``s``. A non-zero ``s`` grows in magnitude by
   ``EXCLAMATION_STEP`` per '!' (at most ``MAX_EXCLAMATIONS``), by
   ``QUESTION_STEP`` per '?' when there are two or three, and by
   ``MANY_QUESTIONS`` when there are more.
6. The score is ``s / sqrt(s^2 + NORMALIZER)`` rounded to 4 places, or 0
   when no token is in the lexicon.

The rules are expressed with built-in array functions (``split``,
``transform``, ``aggregate``) over the valences and kinds of a text's tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.columns import BLANK_RUN_PATTERN, col_

# Constants of the scoring rules (values of the published method).
CAPS_BOOST = 0.733
MODIFIER_STEP = 0.293
DISTANCE_FACTORS = (1.0, 0.95, 0.9)   # for the token 1, 2 and 3 places back
NEGATION = -0.74
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_STEP = 0.18
MANY_QUESTIONS = 0.96
NORMALIZER = 15.0

# Modifier kinds as they appear in the modifiers table.
BOOSTER, DAMPENER, NEGATOR, CONTRAST = "booster", "dampener", "negator", "contrast"

_EDGE_PUNCT = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def tokens(text: str | Column) -> Column:
    """Scoring tokens of a text: blank-separated, edge-stripped, two characters or more."""
    parts = F.split(col_(text), BLANK_RUN_PATTERN)
    stripped = F.transform(parts, lambda t: F.regexp_replace(t, _EDGE_PUNCT, ""))
    return F.filter(stripped, lambda t: F.char_length(t) >= 2)


def _count_char(text: Column, ch: str) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))


def _sign(v: Column) -> Column:
    return F.when(v >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def _modifier_step(kinds: Column, d: int, step: float):
    """The rule for the modifier d places before each token."""
    def modify(x: Column, i: Column) -> Column:
        kind = F.when(i >= d, F.get(kinds, i - d))
        moved = (F.when(kind == BOOSTER, x + _sign(x) * step)
                 .when(kind == DAMPENER, x - _sign(x) * step)
                 .otherwise(x))
        return F.when(x.isNull(), x).when(kind == NEGATOR, moved * NEGATION).otherwise(moved)
    return modify


def score_columns(df, text: str, toks: str, valences: str, kinds: str, out: str = "score"):
    """Adds the compound score of ``text`` given per-token array columns.

    ``valences[i]`` is the lexicon valence of token i (null when it is not
    in the lexicon) and ``kinds[i]`` its modifier kind (null when none).
    Each stage is its own column, so every array is built once per row
    instead of being re-evaluated inside the per-token functions.
    """
    t, vals, knd = F.col(toks), F.col(valences), F.col(kinds)

    def caps(tok: Column) -> Column:
        return tok.rlike(r"\p{Lu}") & ~tok.rlike(r"[\p{Ll}\p{Lt}]")

    df = df.withColumns({
        "__has_lower": F.exists(t, lambda x: x.rlike(r"\p{Ll}")),
        "__pivot": F.array_position(knd, CONTRAST),
        "__matched": F.exists(vals, lambda x: x.isNotNull()),
    })
    # Step 2: capitals.
    has_lower = F.col("__has_lower")
    df = df.withColumn("__v", F.transform(vals, lambda x, i: F.when(
        x.isNotNull() & has_lower & caps(F.get(t, i)), x + _sign(x) * CAPS_BOOST).otherwise(x)))
    # Step 3: modifiers one, two and three places back, in that order.
    for d, factor in enumerate(DISTANCE_FACTORS, start=1):
        df = df.withColumn("__v", F.transform("__v", _modifier_step(knd, d, MODIFIER_STEP * factor)))
    # Step 4: the first contrast word (1-based position, 0 when absent).
    pivot = F.col("__pivot")
    df = df.withColumn("__v", F.transform("__v", lambda x, i: F.when(
        pivot > 0, F.when(i + 1 < pivot, x * BEFORE_CONTRAST)
        .when(i + 1 > pivot, x * AFTER_CONTRAST).otherwise(x)).otherwise(x)))
    # Step 5: sum and punctuation emphasis.
    text_c = F.col(text)
    bangs = F.least(_count_char(text_c, "!"), F.lit(MAX_EXCLAMATIONS))
    marks = _count_char(text_c, "?")
    emphasis = (bangs * EXCLAMATION_STEP
                + F.when(marks > 3, F.lit(MANY_QUESTIONS))
                .when(marks >= 2, marks * QUESTION_STEP).otherwise(F.lit(0.0)))
    df = df.withColumn("__s", F.aggregate("__v", F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))))
    s = F.col("__s")
    df = df.withColumn("__s", F.when(s != 0, s + F.signum(s) * emphasis).otherwise(s))
    # Step 6: normalise.
    score = F.when(F.col("__matched"), F.round(s / F.sqrt(s * s + NORMALIZER), 4)).otherwise(F.lit(0.0))
    return df.withColumn(out, score).drop("__has_lower", "__pivot", "__matched", "__v", "__s")
