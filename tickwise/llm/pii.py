"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict rules find the data that is written in the usual way. Looser generators propose further
spans, which may overlap. Boosted trees judge each proposal by its format and its surroundings.
They learn from the corpus itself. Positive are strict matches that are rewritten in a loose form
where they stand: phone numbers without a plus sign, cards with other separators, addresses with
"(at)". Negative are the other proposals, except those that look like a rewritten match, as they
may be data. A proposal is accepted above a threshold that keeps nearly all accepted ones of a
held-out part right, and only where no strict match is. IP addresses have no loose form, because
with other separators they look like any four numbers.

Spans count code points and end before ``stop``. Null and empty texts hold nothing. Each row is
judged on its own, repeated rows alike.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
# Documents with digits or at signs that the trees learn from.
SAMPLE = 3000
# The most proposals in these documents that reach the driver.
EXAMPLES = 200_000
# Proposals of one text that are judged at once.
BLOCK = 10_000
EXAMPLE_TYPES = (pa.list_(pa.float64()), pa.int32(), pa.string(), pa.bool_())
# The share of accepted proposals that must be right in the held-out part.
PRECISION = 0.995

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match that begins inside a run of digits would also begin at the run's first digit.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

# What the loose generators propose: data with other separators, or without a country code.
PROPOSALS = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?:@|\(at\)|\[at\])[\w-]{1,63}(?:(?:\.|\(dot\)|\[dot\])[\w-]{1,63}){1,8}")),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,4}(?:[.,\x20-][0-9]{1,4}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[\x20._-]{0,2}[0-9]){12,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])\(?[0-9](?:[\x20()./-]{0,3}[0-9]){6,14}(?![0-9])")),
)


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their at signs so that long words stay cheap."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, stop), in order."""
    found = [(start, 0, stop) for start, stop in emails(text)] if "@" in text else []
    if DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for match in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= len(DIGITS.findall(m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> list[tuple[int, int, int]]:
    if not DIGITS.search(text) and "@" not in text and "(at)" not in text and "[at]" not in text:
        return []
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in PROPOSALS
                  for m in pattern.finditer(text))


def features(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format of a span and the characters around it."""
    start, kind, stop = span
    inner = text[start:stop]
    groups = re.findall("[0-9]+", inner)
    digits = "".join(groups)
    before, after = text[max(start - 24, 0):start], text[stop:stop + 8]
    numbers = [int(g[:9]) for g in groups] or [0]
    return [float(x) for x in (
        kind == 0, kind == 1, kind == 2, kind == 3, len(inner), len(digits), len(groups),
        max(map(len, groups), default=0), min(map(len, groups), default=0), len(set(digits)),
        inner.count("."), inner.count(" "), inner.count("-"), inner.count("("),
        bool(digits) and luhn(digits), max(numbers), "@" in inner,
        before[-1:].isalnum(), after[:1].isalnum(), before.endswith(("+", "-", ".", "/", "#", "=", '"')),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after), ":" in before[-3:])]


class Cover:
    """The parts of a text that some spans cover, in order and merged, so that a look-up is a bisection."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts: list[int] = []
        self.stops: list[int] = []
        for start, _, stop in sorted(spans):
            if self.stops and start <= self.stops[-1]:
                self.stops[-1] = max(self.stops[-1], stop)
            else:
                self.starts.append(start)
                self.stops.append(stop)

    def meets(self, span: tuple[int, int, int]) -> bool:
        at = bisect_left(self.starts, span[2]) - 1
        return at >= 0 and self.stops[at] > span[0]


def loose_form(kind: int, value: str) -> str | None:
    """A strict match in one of the forms that the strict rules miss; the value decides which."""
    turn = zlib.crc32(value.encode())
    if KINDS[kind] == "email":
        local, domain = value.split("@")
        return local + ("(at)", "[at]")[turn % 2] + (domain, domain.replace(".", "(dot)"))[turn // 2 % 2]
    if KINDS[kind] == "card":
        return (".", "_", "  ")[turn % 3].join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", value)))
    if KINDS[kind] == "phone":
        groups = re.findall("[0-9]+", value)
        if turn % 2 and len(groups) > 2:  # without the country code
            groups, value = groups[1:], value[value.index(groups[0]) + len(groups[0]):].lstrip(" .-)")
        return (value.lstrip("+"), *(mark.join(groups) for mark in "-. "))[turn // 2 % 4]
    return None


def shape(text: str, span: tuple[int, int, int]) -> str:
    """What a proposal looks like; empty if its format doesn't tell it from other numbers and words."""
    start, kind, stop = span
    inner = text[start:stop]
    if KINDS[kind] == "email":
        return "email" if "@" not in inner else ""
    groups = re.findall("[0-9]+", inner)
    part = text[max(start - 1, 0):start].isalnum() or text[stop:stop + 1].isalnum()
    if part or len(groups) < 2 or KINDS[kind] == "card" and not luhn("".join(groups)):
        return ""
    return " ".join([KINDS[kind], *(str(len(group)) for group in groups)])


def examples(text: str) -> Iterator[tuple[list[float], int, str]]:
    """Features, label and shape of the proposals in a text and in its rewritten matches."""
    strict = strict_spans(text)
    covered = Cover(strict)
    by_kind = [Cover([span for span in strict if span[1] == kind]) for kind in range(len(KINDS))]
    for span in proposals(text):
        if not by_kind[span[1]].meets(span):
            yield features(text, span), 0, "" if covered.meets(span) else shape(text, span)
    for start, kind, stop in strict:
        loose = loose_form(kind, text[start:stop])
        if loose:
            before = text[max(start - 100, 0):start]
            around = before + loose + text[stop:stop + 100]
            own = Cover([(len(before), kind, len(before) + len(loose))])
            for span in proposals(around):
                if own.meets(span):
                    right = span[1] == kind
                    yield features(around, span), int(right), shape(around, span) if right else ""


def training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            held = zlib.crc32(text.encode()) % 10 < 3
            rows = ((*row, held) for row in examples(text))
            while found := list(islice(rows, BLOCK)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), EXAMPLE_TYPES)],
                    ["features", "label", "shape", "held"])


class Judge:
    """Boosted trees and the threshold above which a proposal is accepted.

    The threshold comes from the texts that are ``held`` back from the trees.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray, held: np.ndarray):
        self.trees = BoostedTrees(rows[~held], labels[~held])
        chance = self.trees.probability(rows[held])
        order = np.argsort(-chance, kind="stable")
        right = np.cumsum(labels[held][order]) / np.arange(1, held.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        self.threshold = max(0.5, chance[order][good[-1]]) if len(good) else 1.1

    def accepted(self, text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Proposals away from strict matches that pass; of those that overlap, the first."""
        covered = Cover(strict)
        spans = [span for span in proposals(text) if not covered.meets(span)]
        taken: list[tuple[int, int, int]] = []
        for start in range(0, len(spans), BLOCK):
            block = spans[start:start + BLOCK]
            chance = self.trees.probability(np.array([features(text, span) for span in block]))
            for span, p in zip(block, chance):
                if p >= self.threshold and (not taken or span[0] >= taken[-1][2]):
                    taken.append(span)
        return taken


def fit(docs: DataFrame, text: str = "text", limit: int = SAMPLE, most: int = EXAMPLES) -> Judge | None:
    """Learns from at most ``limit`` different texts and ``most`` of their proposals, chosen by hash.

    None if there are no examples of both sorts.
    """
    likely = docs.select(F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    picked = likely.select(F.xxhash64("text").alias("hash")).distinct().orderBy("hash").limit(limit)
    copies = likely.withColumn("hash", F.xxhash64("text")).join(F.broadcast(picked), "hash")
    sample = copies.dropDuplicates(["hash"]).select("text")
    found = sample.mapInArrow(training_rows, "features array<double>, label int, shape string, held boolean")
    rows = found.orderBy(F.xxhash64("features", "label"), "features", "label", "shape", "held").limit(most).toPandas()
    like_data = rows["shape"].isin(set(rows["shape"][rows["label"] == 1]) - {""})
    rows = rows[(rows["label"] == 1) | ~like_data]
    if rows["label"][~rows["held"]].nunique() < 2:
        return None
    return Judge(np.stack(rows["features"]), rows["label"].to_numpy(), rows["held"].to_numpy(bool))


SPANS = "array<struct<kind: string, start: int, stop: int, strict: boolean>>"


def finder(spark: SparkSession, judge: Judge | None):
    """A function from a text column to its spans, by start and then by kind."""
    shared = spark.sparkContext.broadcast(judge)

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                strict = strict_spans(text)
                spans = [(*s, True) for s in strict]
                if own is not None:
                    spans += [(*s, False) for s in own.accepted(text, strict)]
                rows.append([{"kind": KINDS[kind], "start": start, "stop": stop, "strict": known}
                             for start, kind, stop, known in sorted(spans)])
            yield pa.array(rows, pa.list_(pa.struct([
                ("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("strict", pa.bool_())])))

    return find


def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        rows = []
        for value, found in zip(texts, spans):
            text, parts, at = value.as_py(), [], 0
            for span in found.as_py() or []:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
                at = max(at, span["stop"])
            rows.append("".join([*parts, text[at:]]) if parts else text)
        yield pa.array(rows, pa.string())


def redact(text: Column, spans: Column) -> Column:
    """A text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    return F.arrow_udf(without_spans, "string")(text, spans)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, which replaces a column of that name."""
    return docs.withColumn("spans", finder(docs.sparkSession, fit(docs, text))(F.col(text)))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: strict matches by kind, their digest, and all spans."""
    found = find_personal_data(tables.read_documents(spark, folder))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
