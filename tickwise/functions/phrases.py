"""Phrases of several words that count as one token.

All phrases become one regular expression in the shape of a word tree, so phrases that start alike
share their first steps, and a longer phrase is tried before a shorter one that it starts with.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that part a text into tokens, so no token contains them.
BETWEEN_WORDS, AROUND_PHRASE = "\x1f", "\x1e"


def phrase_pattern(phrases: Iterable[Iterable[str]]) -> str:
    """A pattern that finds the longest of ``phrases``, each a sequence of tokens, in any case."""
    tree: dict = {}
    for phrase in phrases:
        node = tree
        for word in phrase:
            node = node.setdefault(word, {})
        node[None] = {}  # a phrase may end here

    def branches(node: dict) -> str:
        options = []
        for word in sorted(filter(None, node)):
            after = {key: value for key, value in node[word].items() if key is not None}
            more = f"(?:{BETWEEN_WORDS}{branches(node[word])}){'?' if None in node[word] else ''}" if after else ""
            options.append(re.escape(word) + f"(?={BETWEEN_WORDS})" + more)
        return f"(?:{'|'.join(options)})"

    return f"(?iu)(?<={BETWEEN_WORDS}){branches(tree)}"


def join_phrases(tokens: Column, pattern: str) -> Column:
    """The tokens, with each phrase as one token whose words stand between ``BETWEEN_WORDS``.

    Phrases are taken from left to right and don't overlap.
    """
    text = F.concat(F.lit(BETWEEN_WORDS), F.array_join(tokens, BETWEEN_WORDS), F.lit(BETWEEN_WORDS))
    # Every second piece is a phrase.
    pieces = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{AROUND_PHRASE}$0{AROUND_PHRASE}")), AROUND_PHRASE)
    return F.flatten(F.transform(pieces, lambda piece, place: F.when(place % 2 == 1, F.array(piece)).otherwise(
        F.filter(F.split(piece, BETWEEN_WORDS), lambda word: word != ""))))
