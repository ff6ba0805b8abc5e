"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from tickwise.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    # Made-up words over few letters, so that many are near each other and runs of equal letters occur.
    words = list({"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(600)})
    counts = {word: rng.choice([3, 3, 4, 6, 7, 13, 30, 64, 150, 400]) for word in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == plain_variants(counts)


def test_long_chains_reach_their_end(spark):
    counts = {"a" * size: 2 ** size for size in range(1, 40)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.root for r in found.collect()} == {"a" * 39}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Étage ÉTAGE étage Paris-PARIS", "paris étage\nparis x", None, "", "long-words " * 50_000, "tree trees Trees"]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"paris": 4, "words": 50_000}
    folded = {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()}
    assert folded["Étage"] == folded["étage"] == 2
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_repeated_rows_count_each_time(spark):
    docs = spark.createDataFrame([("house",), ("house",), ("house",), ("mouse mouse",), ("mouse",)], "text string")
    rows = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert rows == {("house", None, "house", 3, 1, None), ("mouse", None, "mouse", 3, 1, None)}
