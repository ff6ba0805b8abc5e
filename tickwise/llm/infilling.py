"""Rearranges documents so that a model learns to fill in a missing middle.

A document is cut at two line ends into prefix, middle and suffix, and the middle goes last:
``<P>prefix<S>suffix<M>middle`` (form "psm") or ``<S>suffix<P>prefix<M>middle`` ("spm"). Hashes
of the document's id choose the cuts and the form, so the result doesn't depend on the run.
Documents that are empty, hold one of the marks or aren't chosen stay as they are ("plain").

Texts are handled as pieces of a few kilobytes with their place in the output. One shuffle
brings the pieces of a document together and sorts them by place. From there on they are
streamed, so that no task holds a document while it writes, hashes or restores it; restoring
sorts the pieces again where they are.

A null text counts as empty, a null id as the text "None". Rows with equal id and text have
equal pieces, which are handled once for each part of the input; every row gets its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables

PIECE_BYTES = 4096
BATCH_ROWS = 2000
FACTS = "doc_id string, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row binary, {FACTS}, place long, piece binary, digest string"
ROW, FORM, PLACE, PIECE, DIGEST = 0, 3, 6, 7, 8
# Places of a part's pieces when the text is restored start at its number times this.
PART = 1 << 40
ARROW_TYPES = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}


@dataclass(frozen=True)
class Infilling:
    """Which documents are rearranged (in per cent), how many of them suffix first, and the marks."""

    seed: int = 7
    share: int = 100
    suffix_first: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def marks(self) -> tuple[bytes, bytes, bytes]:
        """The marks in the order that their parts have in the text."""
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()

    def numbers(self, doc_id: str) -> list[int]:
        digest = sha256(f"{self.seed}:{doc_id}".encode()).digest()
        return [int.from_bytes(digest[at:at + 4]) for at in range(0, 16, 4)]


def count_chars(data: bytes) -> int:
    """Characters of UTF-8 text: its bytes without continuation bytes."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def cut(data: bytes, start: int, stop: int, ends: np.ndarray) -> Iterator[bytes]:
    """Pieces of whole lines; only a line that is longer than a piece is cut itself."""
    while start < stop:
        last = min(start + PIECE_BYTES, stop)
        if last < stop:
            line = int(np.searchsorted(ends, last, side="right")) - 1
            if line >= 0 and ends[line] > start:
                last = int(ends[line])
        yield data[start:last]
        start = last


def arranged(data: bytes, doc_id: str, rules: Infilling) -> tuple[tuple, Iterator[bytes]]:
    """``n``, ``form``, ``prefix_chars`` and ``middle_chars`` of a text, and its output in pieces."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    if data and not data.endswith(b"\n"):
        ends = np.append(ends, len(data))
    n = len(ends)
    first, second, chosen, turned = rules.numbers(doc_id)
    if not data or any(mark in data for mark in rules.marks()) or chosen % 100 >= rules.share:
        return (n, "plain", None, None), cut(data, 0, len(data), ends) if data else iter([b""])
    stops = sorted((first % (n + 1), second % (n + 1)))
    opening, closing = (int(ends[stop - 1]) if stop else 0 for stop in stops)
    bounds = (0, opening), (opening, closing), (closing, len(data))
    form, order = ("spm", (2, 0, 1)) if turned % 100 < rules.suffix_first else ("psm", (0, 2, 1))

    def pieces() -> Iterator[bytes]:
        for part in order:
            yield rules.marks()[part]
            yield from cut(data, *bounds[part], ends)

    return (n, form, count_chars(data[:opening]), count_chars(data[opening:closing])), pieces()


def to_batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in small Arrow batches; ``columns`` lists names and types."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])
    while held := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema)


def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns))


def rearrange(docs: DataFrame, rules: Infilling = Infilling(), text: str = "text") -> DataFrame:
    """The output of all documents in pieces, those of one document together and in order.

    ``doc_id`` is text. ``n`` counts the lines; ``prefix_chars`` and ``middle_chars`` are null
    for plain documents. ``row`` tells documents apart that have equal ids.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part, name, data in zip(*batch.columns):
                part, name, data = part.as_py(), name.as_py(), data.as_py() or b""
                # Copies in other parts of the input are kept apart, so that no task gets them all.
                row = blake2b(f"{part}:{name}:".encode() + data, digest_size=16).digest()
                facts, pieces = arranged(data, str(name), rules)
                for place, piece in enumerate(pieces):
                    yield row, name, *facts, place, piece, None

    texts = docs.select(F.spark_partition_id(), F.col("doc_id").cast("string"), F.col(text).cast("binary"))
    return (texts.mapInArrow(lambda batches: to_batches(emit(batches), PIECES), PIECES)
            .repartition("row").sortWithinPartitions("row", "place"))


class Document:
    """The pieces of one document, each once; ``copies`` tells how many equal rows gave them."""

    def __init__(self, pieces: Iterator[tuple]):
        self.pieces, self.copies = pieces, 0

    def __iter__(self) -> Iterator[tuple]:
        for _, same in groupby(self.pieces, itemgetter(PLACE)):
            yield next(same)
            self.copies = max(self.copies, 1 + sum(1 for _ in same))


def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
    for _, pieces in groupby(to_rows(batches), itemgetter(ROW)):
        yield Document(pieces)


def restore(pieces: DataFrame, rules: Infilling = Infilling()) -> DataFrame:
    """The documents that ``rearrange`` was given, from its output and their forms, again in pieces.

    One piece of each document carries the SHA-256 ``digest`` of the whole output.
    """
    parts = {mark: number for number, mark in enumerate(rules.marks())}

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for document in documents(batches):
            digest, part, last = sha256(), 0, None
            for piece in document:
                if last:
                    yield last
                data = piece[PIECE]
                digest.update(data)
                if piece[FORM] != "plain" and data in parts:
                    part, data = parts[data], b""
                last = (*piece[:PLACE], part * PART + piece[PLACE], data, None)
            for _ in range(document.copies):
                yield *last[:DIGEST], digest.hexdigest()

    return (pieces.mapInArrow(lambda batches: to_batches(relabel(batches), PIECES), PIECES)
            .sortWithinPartitions("row", "place"))


class Digest:
    """Hashes pieces as they come."""

    def __init__(self):
        self.hash = sha256()
        self.add = self.hash.update

    def result(self) -> str:
        return self.hash.hexdigest()


class Text:
    """Joins pieces to a text."""

    def __init__(self):
        self.parts = []
        self.add = self.parts.append

    def result(self) -> str:
        return b"".join(self.parts).decode()


def per_document(pieces: DataFrame, collector: type[Digest] | type[Text], name: str) -> DataFrame:
    """One row per document with what ``collector`` makes of its pieces, in a column called ``name``.

    ``digest`` is that of the output if ``pieces`` are restored ones, and else null.
    """
    columns = f"{FACTS}, digest string, {name} string"

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for document in documents(batches):
            collected, digest = collector(), None
            for piece in document:
                collected.add(piece[PIECE])
                digest = digest or piece[DIGEST]
            row = (*piece[1:PLACE], digest, collected.result())
            yield from repeat(row, document.copies)

    return pieces.mapInArrow(lambda batches: to_batches(collect(batches), columns), columns)


def infilled_texts(docs: DataFrame, rules: Infilling = Infilling()) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``text``."""
    names = dict(docs.dtypes)
    return per_document(rearrange(docs, rules), Text, "text").drop("digest").withColumn(
        "doc_id", F.col("doc_id").cast(names["doc_id"]))


def infilling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, form, lengths, and digests of the output and of the text restored from it."""
    docs = tables.read(spark, folder, "documents")
    found = per_document(restore(rearrange(docs)), Digest, "restored_sha256")
    return found.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n", "form",
                        "prefix_chars", "middle_chars", F.col("digest").alias("output_sha256"), "restored_sha256")
