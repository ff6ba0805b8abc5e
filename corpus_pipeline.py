"""Cleans a corpus for language-model training, stage by stage.

Each stage reads the documents that the one before it kept, from a written table. All but
the last return the columns of ``documents``. While an operator adds columns of its own, the
document's row waits in one column, so that its names can't clash with theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, decontamination, pii, simhash, tables, toxicity
from tickwise.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, doesn't reject."""
    labels = tables.read(spark, folder, "labels")
    model = toxicity.fit(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels)
    return docs.filter(model.score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the first by id, file and place in the file.

    Ids may repeat or be null. ``docs`` must be read from Parquet files, which give each row its place.
    """
    place = F.struct("doc_id", "_metadata.file_path", "_metadata.row_index")
    placed = docs.select(place.alias("place"), "text", F.struct("*").alias("document"))
    first = simhash.near_duplicates(placed, "place").filter("doc_id = component_id")
    return placed.join(first.select(F.col("doc_id").alias("place")), "place", "left_semi").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = docs.select("text", F.struct("*").alias("document"))
    found = decontamination.find_items(rows, tables.read(spark, folder, "benchmark"))
    return found.filter(F.size("hit_words") == 0).select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars``, if there, follows the text."""
    found = pii.find_personal_data(docs.select("text", F.struct("*").alias("document")))
    clean = found.select(pii.redact(F.col("text"), F.col("spans")).alias("text"), "document")
    changed = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(changed.alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = bpe.encode_documents(docs, bpe.default_tokenizer())
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder."""
    docs = tables.read(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
