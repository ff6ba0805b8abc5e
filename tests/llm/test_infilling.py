"""Fill-in-the-middle documents against a plain cut of whole strings."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from tickwise.llm import infilling
from tickwise.llm.infilling import Infilling


def plain(doc_id, text, share=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= share:
        return len(lines), "plain", None, None, text
    first, last = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
    if h4 % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_documents():
    rng = random.Random(2)
    texts = ["".join(rng.choices(["word ", "é", "\n", "\r", "<", "P>", "𝄞\n"], k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "\n", "a<S>b\nc", "line é\n" * 30_000, "é" * 100_000, "x" * 5000 + "\n" + "y" * 9000]
    return list(enumerate(texts)) + [(3, texts[3]), (3, texts[3]), (3, "other\ntext"), (None, "no\nid")]


@pytest.mark.parametrize("share, suffix_first", [(100, 50), (40, 0)])
def test_outputs_match_a_plain_cut(spark, share, suffix_first):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, piece string").repartition(3)
    found = infilling.infilled_texts(docs, Infilling(share=share, suffix_first=suffix_first)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(
        repr((doc_id, *plain(doc_id, text, share, suffix_first))) for doc_id, text in rows)


def test_report_restores_every_text(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = infilling.infilling_report(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text in rows:
        *facts, output = plain(doc_id, text)
        want.append((doc_id, *facts, *(sha256(t.encode()).hexdigest() for t in (output, text or ""))))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_empty_table(spark):
    assert infilling.infilled_texts(spark.createDataFrame([], "doc_id int, text string")).count() == 0
