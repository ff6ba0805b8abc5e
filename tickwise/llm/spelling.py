"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets an end mark and is rotated to each of its places, as in a permuterm index.
The rotation that begins behind a character ends with it, so all words that differ in that
place alone share the rotation without its last character. A word that lacks the character
altogether has the shared part as a whole rotation. Near words thus meet under one key and
no pair of words is compared.

Under a key each word has another character in the skipped place. A group is therefore never
larger than the alphabet, however many words there are, and it gives one row per word.

Null texts have no words. Repeated rows count as often as they occur; ids aren't looked at.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "\u0000"


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS,
                min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: runs of ``letters`` with A-Z in lower case, and how often they occur.

    Words shorter than ``min_length`` characters or rarer than ``min_count`` are left out.
    """
    folded = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(folded, F.lit(letters), F.lit(0))).alias("word"))
    return (words.filter(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """One row per word and key: ``key``, ``kind``, ``word`` and ``n``.

    Kind "replace" holds the words that have a character where the key skips one. Kind "insert"
    holds them again, with the word that lacks the character as ``whole``. In a run of equal
    characters only the first counts there, so that two words meet under one such key.
    """
    word, size = F.col("word"), F.length("word")

    def part(start: Column, stop: Column) -> Column:
        return F.substr(word, start + 1, stop - start)

    def skipping(at: Column) -> Column:
        key = F.concat(part(at + 1, size), F.lit(END), part(F.lit(0), at))
        opens_run = (at == 0) | (part(at, at + 1) != part(at - 1, at))
        return F.array(F.struct(key.alias("key"), F.lit("replace").alias("kind"), F.lit(False).alias("whole")),
                       F.when(opens_run, F.struct(key.alias("key"), F.lit("insert").alias("kind"),
                                                  F.lit(False).alias("whole"))))

    def complete(at: Column) -> Column:
        key = F.concat(part(at, size), F.lit(END), part(F.lit(0), at))
        return F.struct(key.alias("key"), F.lit("insert").alias("kind"), F.lit(True).alias("whole"))

    skipped = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), skipping))
    whole = F.transform(F.sequence(F.lit(0), size), complete)
    rows = words.filter(size > 0).select("word", "n", F.explode(F.concat(skipped, whole)).alias("_at"))
    return rows.filter("_at IS NOT NULL").select("_at.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Per word that has near words: how many (``n_near``), and the commonest (``near``, ``near_n``).

    ``words`` has distinct words and their counts ``n``. Ties go to the first word in code-point order.
    """
    # Negative counts sort the commonest word first.
    member = F.struct((-F.col("n")).alias("rank"), "word")
    groups = rotations(words).groupBy("key", "kind").agg(
        F.sort_array(F.collect_list(F.when(~F.col("whole"), member))).alias("longer"),
        F.min(F.when(F.col("whole"), member)).alias("shorter"))
    first, second = F.get("longer", F.lit(0)), F.get("longer", F.lit(1))

    def found(of: Column, near: Column, best: Column) -> Column:
        return F.struct(of["word"].alias("word"), near.cast("long").alias("n_near"), best.alias("best"))

    replaced = F.transform("longer", lambda own, at: found(
        own, F.size("longer") - 1, F.when(at == 0, second).otherwise(first)))
    inserted = F.concat(F.transform("longer", lambda own: found(own, F.lit(1), F.col("shorter"))),
                        F.array(found(F.col("shorter"), F.size("longer"), first)))
    pairs = groups.filter(F.when(F.col("kind") == "replace", F.size("longer") > 1)
                          .otherwise((F.size("longer") > 0) & F.col("shorter").isNotNull()))
    rows = pairs.select(F.explode(F.when(F.col("kind") == "replace", replaced).otherwise(inserted)).alias("_row"))
    return (rows.groupBy("_row.word").agg(F.sum("_row.n_near").alias("n_near"), F.min("_row.best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n")))


def follow(links: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``: where a chain of ``links`` (``word``, ``form``) of at most ``longest`` steps ends.

    Each pass doubles the steps already taken.
    """
    roots = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        roots = checkpoint(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct words with counts ``n``.

    ``form`` is the commonest near word, if it is at least ``times`` as common as the word, and else
    null. ``root`` is where the chain of forms ends: the word itself if it has no form. Words without
    characters have no near words.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common, or chains could be endless")
    words = checkpoint(words.select("word", "n"))
    near = near_words(words)
    chosen = F.col("near_n") >= times * F.col("n")
    forms = checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("near")).alias("form"), F.when(chosen, F.col("near_n")).alias("form_n")))
    # Counts at least double with each step, which bounds the length of a chain.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    longest = int(math.log(most / max(least, 1), times)) + 1 if most else 0
    roots = follow(forms.filter("form IS NOT NULL"), longest)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among all words of ``docs``; see ``count_words`` and ``group_variants``."""
    return group_variants(count_words(docs, text))
