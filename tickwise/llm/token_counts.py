"""Token counts of texts without their token ids.

Within a batch of documents, each distinct pre-token is encoded once to find its
number of pieces. That number is joined to the pre-tokens of each document and
summed. Pre-tokens stay in the task that read them: a document has hundreds, so
shuffling them would move more bytes than the texts hold.

Null and empty texts have no tokens. Repeated rows are counted alike, each in a row of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.bpe import (BytePairVocabulary, Splitter, default_tokenizer, encode_new_words,
                              texts_in_blocks)

# Longest input, in tokens, of the models that the counts are for.
TOKEN_LIMIT = 512


def token_counter(spark: SparkSession, path: str):
    """A function from a text column to its number of tokens, for the tokenizer file at ``path``."""
    shared = spark.sparkContext.broadcast(BytePairVocabulary.load(path))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        split, pieces = Splitter(vocabulary), {}
        for batch in batches:
            totals = []
            for texts in texts_in_blocks(batch):
                frequencies = [Counter(split(text)) for text in texts]
                encode_new_words(vocabulary, pieces, set(chain.from_iterable(frequencies)), keep=len)
                totals += [sum(pieces[word] * n for word, n in own.items()) for own in frequencies]
            yield pa.array(totals, pa.int64())

    return count


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``over_limit``; they replace columns of the same names."""
    counted = docs.withColumn("n_tokens", token_counter(docs.sparkSession, path)(F.col(text)))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed the limit."""
    counted = count_tokens(tables.read_documents(spark, folder), path or default_tokenizer())
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          "n_tokens", "over_limit")
