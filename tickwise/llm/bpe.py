"""Byte-pair encoding and decoding of texts.

A text is cut into pre-tokens, and each distinct pre-token of a batch is encoded
once. A greedy longest match proposes its tokens. A proposal is the right encoding
exactly if no neighbouring pair of tokens would have been merged across its
border, which is checked for the pairs of all words at once, in numpy. Words that
fail the check are merged step by step.

Null and empty texts have no tokens. Special tokens in a text become their own id. Each row is coded
on its own, repeated rows alike.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables

NEVER = np.int64(1 << 62)
# Encoded words a task remembers. It bounds memory and does not change results.
MEMO_WORDS = 400_000
# Words of up to so many bytes are merged with plain lists, longer ones with a queue.
SHORT = 48
# Characters with the White_Space property.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


# The same cut for texts without the characters that ``rare_characters`` lists.
PLAIN_WORDS = re.compile(r" ?[^\W\d_]++|'(?:[stmd]|re|ve|ll)| ?(?:\d++|(?:[^\s\w]|_)++)"
                         r"|\s+(?!\S)|\s+")


def number_signs() -> str:
    """Characters such as ``²`` that are numbers but not digits."""
    return "".join(c for c in map(chr, range(sys.maxunicode + 1))
                   if unicodedata.category(c) in ("Nl", "No"))


def word_pattern(signs: str) -> str:
    """A pattern for pre-tokens: contractions, letters, numbers, other signs, space.

    Python's ``\\w`` has no class of its own for number signs, so they are listed.
    """
    return (rf"'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_{signs}]+|[\d{signs}]+|(?:[^\w{SPACE}]|_)+)"
            rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def rare_characters(signs: str) -> str:
    """A pattern for what Python's classes treat differently; it may find too much."""
    return f"[{''.join(c for c in signs if c < chr(0x10000))}\x1c-\x1f\U00010000-\U0010ffff]"


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BytePairVocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: dict):
        letters = byte_letters()
        model = definition["model"]
        special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.special = special
        size = max([*model["vocab"].values(), *special.values()]) + 1
        self.tokens: list[bytes] = [b""] * size
        for token, number in model["vocab"].items():
            if token not in special:
                self.tokens[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            self.tokens[number] = token.encode()
        self.ids = {t: i for i, t in enumerate(self.tokens) if t and i not in special.values()}
        signs = number_signs()
        self.word_pattern, self.rare_pattern = word_pattern(signs), rare_characters(signs)

        # The merge that makes a token, and the two tokens that it joins.
        self.made_by = np.full(size, -1, np.int64)
        self.first = np.zeros(size, np.int64)
        self.second = np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, made = model["vocab"][left], model["vocab"][right], model["vocab"][left + right]
            self.merges[a, b] = rank
            self.made.append(made)
            if self.made_by[made] < 0:
                self.made_by[made], self.first[made], self.second[made] = rank, a, b
        pairs = np.array([a * size + b for a, b in self.merges] or [0], np.int64)
        ranks = np.array([*self.merges.values()] or [NEVER], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], ranks[order]
        self.letters = [self.ids.get(bytes([b]), 0) for b in range(256)]
        # The longest token that begins with the same four bytes bounds the greedy match.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:4]] = max(self.reach.get(token[:4], 1), len(token))

    @classmethod
    def load(cls, path: str) -> BytePairVocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        out, at, ids, reach = [], 0, self.ids, self.reach
        while at < len(word):
            end = min(len(word), at + reach.get(word[at:at + 4], 3))
            while (found := ids.get(word[at:end])) is None:
                end -= 1
            out.append(found)
            at = end
        return out

    def keeps_border(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens: does merging leave their border alone?

        Both tokens are taken apart at the border, latest merge first. The pieces that
        then touch must not have a merge that comes before either piece is used up.
        """
        x, y = left.astype(np.int64), right.astype(np.int64)
        x_until, y_until = np.full(len(x), NEVER), np.full(len(x), NEVER)
        keeps = np.ones(len(x), bool)
        open_ = np.arange(len(x))
        while len(open_):
            a, b = x[open_], y[open_]
            key = a * len(self.tokens) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == key, self.ranks[at], NEVER)
            # Of two equal merges that overlap, the left one is made.
            crossed = (rank < x_until[open_]) & (rank <= y_until[open_]) & (rank < NEVER)
            keeps[open_[crossed]] = False
            x_made, y_made = self.made_by[a], self.made_by[b]
            going = ~crossed & ((x_made >= 0) | (y_made >= 0))
            part_x = open_[going & (x_made > y_made)]
            part_y = open_[going & (x_made <= y_made)]
            x_until[part_x], x[part_x] = self.made_by[x[part_x]], self.second[x[part_x]]
            y_until[part_y], y[part_y] = self.made_by[y[part_y]], self.first[y[part_y]]
            open_ = open_[going]
        return keeps

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: apply the earliest merge, leftmost first, until none is left."""
        ids = [self.letters[b] for b in word]
        return self.merge_short(ids) if len(ids) <= SHORT else self.merge_long(ids)

    def merge_short(self, ids: list[int]) -> list[int]:
        find, never = self.merges.get, len(self.made)
        ranks = [find(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            i = ranks.index(rank)
            ids[i] = self.made[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), never)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same in time n log n: the queue holds possible merges, some of them outdated."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        find = self.merges.get
        queue = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := find(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or find((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = self.made[rank], -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
                if (rank := find((ids[i], ids[after[j]]))) is not None:
                    heapq.heappush(queue, (rank, i))
            if before[i] >= 0 and (rank := find((ids[before[i]], ids[i]))) is not None:
                heapq.heappush(queue, (rank, before[i]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word: propose, check all borders, mend the words that fail."""
        proposed = [self.propose(word) for word in words]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1],
                                 return_inverse=True)
        keeps = self.keeps_border(pairs // len(self.tokens), pairs % len(self.tokens))
        for i in np.unique(owner[inside[~keeps[which]]]).tolist():
            proposed[i] = self.merge(words[i])
        return proposed


class Splitter:
    """Cuts texts into pre-tokens and special tokens."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.all_words = re.compile(vocabulary.word_pattern).findall
        self.rare = re.compile(vocabulary.rare_pattern).search
        self.special = vocabulary.special
        names = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, names))})").split if names else None

    def words(self, text: str) -> list[str]:
        return self.all_words(text) if self.rare(text) else PLAIN_WORDS.findall(text)

    def __call__(self, text: str) -> list[str]:
        if self.cut is None or not any(name in text for name in self.special):
            return self.words(text)
        return list(chain.from_iterable([part] if part in self.special else self.words(part)
                                        for part in self.cut(text)))


def encode_new_words(vocabulary: BytePairVocabulary, memo: dict, words: Iterable[str],
                     keep=tuple) -> None:
    """Encode the words that ``memo`` lacks and store ``keep`` of their ids there."""
    new = list(set(words).difference(memo))
    if len(memo) + len(new) > MEMO_WORDS:
        memo.clear()
        new = list(set(words))
    plain = [w for w in new if w not in vocabulary.special]
    memo.update((w, keep([vocabulary.special[w]])) for w in new if w in vocabulary.special)
    memo.update(zip(plain, map(keep, vocabulary.encode_words([w.encode() for w in plain]))))


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit numbers, which take little memory and are quick to join."""
    return array("i", ids).tobytes()


def list_array(rows: list[bytes]) -> pa.Array:
    """A column of lists from packed ids."""
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def texts_in_blocks(batch: pa.Array, characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of a batch, in lists of about so many characters; null becomes empty."""
    block, size = [], 0
    for value in batch:
        text = value.as_py() or ""
        block.append(text)
        size += len(text)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def encoder(spark: SparkSession, path: str):
    """A function from a text column to its token ids, for the tokenizer file at ``path``.

    The file is read here and sent to the executors.
    """
    shared = spark.sparkContext.broadcast(BytePairVocabulary.load(path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        split, memo = Splitter(vocabulary), {}
        for texts in chain.from_iterable(map(texts_in_blocks, batches)):
            words = [split(text) for text in texts]
            encode_new_words(vocabulary, memo, set(chain.from_iterable(words)), keep=packed)
            yield list_array([b"".join(map(memo.__getitem__, own)) for own in words])

    return encode


def decode_ids(tokens: list[bytes], ids: pa.Array) -> str:
    numbers = ids.fill_null(-1).to_numpy()
    places = np.where((numbers >= 0) & (numbers < len(tokens)), numbers, len(tokens) - 1)
    return b"".join(map(tokens.__getitem__, places.tolist())).decode("utf-8", "replace")


def decoder(spark: SparkSession, path: str):
    """A function from a column of token ids to its text; ids outside the vocabulary give nothing."""
    shared = spark.sparkContext.broadcast(BytePairVocabulary.load(path).tokens)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Ids outside the vocabulary, and null ids, are led to the empty last place.
        tokens = [*shared.value, b""]
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield pa.array([decode_ids(tokens, ids.values) if ids.is_valid else None
                                for ids in batch[start:start + 500]], pa.string())

    return decode


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``token_ids`` and ``decoded``, the text that the ids stand for.

    They replace columns of the same names.
    """
    spark = docs.sparkSession
    encoded = docs.withColumn("token_ids", encoder(spark, path)(F.col(text)))
    return encoded.withColumn("decoded", decoder(spark, path)(F.col("token_ids")))


def encoding_digest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per document: token count and digests of the token ids and of the decoded text."""
    coded = encode_documents(tables.read_documents(spark, folder), path or default_tokenizer())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        tables.sha256_of_list(F.col("token_ids")).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


