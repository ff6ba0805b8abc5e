"""Coding, counting, decontamination and personal data, against plain versions of each.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256
from types import SimpleNamespace

import pytest

from tickwise.llm import bpe, decontamination, pii, token_counts

TEXTS = ["", None, " ", "Plain words, it's 12 o'clock.", "<|endoftext|>a  <|endoftext|> b", "x² ½ ⅷ 日本語 🙂",
         "a" * 3000, "tab\tand\n\n lines \x1c.", "same text", "same text"]


def frame(spark, texts):
    """Documents with columns whose names clash with those of the results."""
    rows = [(i, text, "n", [0]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, token_ids array<int>")


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(bpe.default_tokenizer())


def test_codes_equal_the_tokenizer_library(spark, library):
    rng = random.Random(0)
    texts = TEXTS + ["".join(chr(rng.choice([32, rng.randrange(33, 127), rng.randrange(0xA0, 0x3000)]))
                             for _ in range(30)) for _ in range(300)]
    coded = bpe.encode_documents(frame(spark, texts), bpe.default_tokenizer()).collect()
    counted = token_counts.count_tokens(frame(spark, texts), bpe.default_tokenizer()).collect()
    for row, count in zip(sorted(coded), sorted(counted, key=lambda r: r.doc_id)):
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want
        assert row.decoded == (row.text or "")
        assert count.n_tokens == len(want)


def test_every_token_encodes_to_itself():
    vocabulary = bpe.BytePairVocabulary.load(bpe.default_tokenizer())
    words = random.Random(1).sample(sorted(vocabulary.ids), 3000)
    assert vocabulary.encode_words(words) == [[vocabulary.ids[word]] for word in words]


def test_both_ways_of_merging_agree():
    vocabulary = bpe.BytePairVocabulary.load(bpe.default_tokenizer())
    rng = random.Random(3)
    for letters in ("a", "ab", " the", "einrstund", "".join(map(chr, range(33, 300)))):
        word = "".join(rng.choices(letters, k=rng.randrange(1, 200))).encode()
        ids = [vocabulary.letters[b] for b in word]
        assert vocabulary.merge_short([*ids]) == vocabulary.merge_long([*ids])


def plain_matches(text, items, width=10):
    def words(value):
        return decontamination.words_of((value or "").encode())

    own, hits, found = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        size = min(width, len(parts))
        for at in range(len(parts) - size + 1) if parts else ():
            for start in range(len(own) - size + 1):
                if own[start:start + size] == parts[at:at + size]:
                    hits.update(range(start, start + size))
                    found.add(name)
    return sorted(hits), sorted(str(name) for name in found if name is not None)


@pytest.mark.parametrize("block", [20, 4_000_000])
def test_benchmark_items_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    letters = "a b c d e f g h i j k l"
    items = [(1, "one"), (2, "Two three"), (3, None), (4, ""), (None, "x y z"), (5, letters), (5, letters)]
    texts = ["One two, THREE", None, "", "x y z x y", letters[2:20] + " " + letters, "three two", letters[:18]]
    found = decontamination.find_items(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        assert (row.hit_words, row["items"]) == plain_matches(row.text, items)


def test_strict_personal_data_matches_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice(["@", ".", "a", "1", "23", "-", " ", "_", "b.c", "300", "é"]) for _ in range(20))
        spans = pii.strict_spans(text)
        assert [s[::2] for s in spans if s[1] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[::2] for s in spans if s[1] == 1] == [
            m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def plain_report(text):
    """Counts and digest of the strict matches, by the plain patterns."""
    def card(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: card(re.sub("[^0-9]", "", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    spans = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, pattern, right) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if right(m[0])]
    counts = [sum(at == kind for _, at, _ in spans) for kind in range(4)]
    return *counts, sha256(",".join(span for *_, span in sorted(spans)).encode()).hexdigest()


def test_report_equals_plain_patterns_for_all_kinds(spark, tmp_path):
    rng = random.Random(6)
    # Made-up contacts and numbers, whole and in parts.
    parts = ["me@example.com", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "+1 (555) 010-0199", "+", " ", "-", "é",
             "4111-1111-1111-1112", "0", "378282246310005", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)] + [None, "", "1.2.3.0004"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = pii.personal_data_report(spark, str(tmp_path)).collect()
    assert {tuple(r)[:-1] for r in found} == {(i, *plain_report(text)) for i, text in enumerate(texts)}
    assert sum(r.n_card for r in found) > 50 < sum(r.n_phone for r in found)


def test_very_long_numbers_and_logs_are_searched_quickly():
    assert [span[1] for span in pii.strict_spans(f"1.2.3.{'0' * 5000}4")] == [1]
    assert pii.strict_spans(f"1.2.3.{'9' * 5000}") == []
    # A made-up server log of 10 MB.
    log = "".join(f"2024-01-0{i % 9 + 1} 10.0.{i % 256}.7 GET /item/{i} user{i}@example.com\n" for i in range(180_000))
    started = time.monotonic()
    assert sum(1 for _ in pii.examples(log[:len(log) // 10])) > 10_000
    judge = pii.Judge.__new__(pii.Judge)
    judge.trees, judge.threshold = SimpleNamespace(probability=lambda rows: rows[:, 0]), 0.5
    strict = pii.strict_spans(log)
    judge.accepted(log, strict)
    assert len(strict) == 360_000 and time.monotonic() - started < 60


def test_personal_data_is_redacted(spark):
    texts = [None, "", "mail me@example.com or +1 (555) 010-0199 now", "card 4111 1111 1111 1111, host 10.0.0.1",
             "card 4111 1111 1111 1112"]
    found = pii.find_personal_data(frame(spark, texts))
    clean = {r.doc_id: r.clean for r in found.withColumn("clean", pii.redact(found.text, found.spans)).collect()}
    assert clean == {0: None, 1: "", 2: "mail [EMAIL] or [PHONE] now", 3: "card [CARD], host [IP]", 4: texts[4]}


def test_loosely_written_personal_data_is_redacted_however_common(spark):
    rng = random.Random(4)

    def digits(count):
        return "".join(rng.choices("0123456789", k=count))

    def card():
        first = digits(15)
        return next(first + last for last in "0123456789" if pii.luhn(first + last))

    # All made up: a few values in the usual form, twice as many in loose ones, and other numbers.
    usual = [text for i in range(150) for text in (
        f"call +1 ({digits(3)}) 555-{digits(4)} now", f"write to user{i}@mail{i % 7}.example.com today",
        f"paid with {card()} then")]
    loose = [text for i in range(300) for text in (
        f"call ({digits(3)}) 555-{digits(4)} now", f"write to user{i}(at)mail{i % 7}.example.org today",
        "paid with " + ".".join(re.findall("....", card())) + " then")]
    other = [text for i in range(300) for text in (
        f"on 20{digits(2)}-0{i % 9 + 1}-1{i % 10} we met", f"order {digits(9)} left", f"key a{digits(8)}f{digits(9)}c")]
    found = pii.find_personal_data(frame(spark, usual + loose + other))
    rows = found.withColumn("clean", pii.redact(found.text, found.spans)).orderBy("doc_id").collect()
    clean = [row.clean for row in rows]
    want = ["call [PHONE] now", "write to [EMAIL] today", "paid with [CARD] then"]
    right = [a == b for a, b in zip(clean[450:1350], want * 300)]
    assert all(sum(right[kind::3]) >= 285 for kind in range(3))
    assert sum(a != b for a, b in zip(clean[1350:], other)) <= 9


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(pii, "Judge", lambda rows, labels, held: len(rows))
    # Made-up contact lines.
    texts = [text for i in range(9) for text in (f"mail me{i}@example.com or +1 (555) 010-019{i}", f"order 12345678{i} left")]
    assert pii.fit(frame(spark, texts + texts[:1] * 200)) == pii.fit(frame(spark, texts)) > 0
