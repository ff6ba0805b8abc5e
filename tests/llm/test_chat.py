"""Chat formatting: what is read back, how long windows are and what the loss mask covers."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickwise.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns():
    """Invented conversations, some with control strings, line breaks and very long turns."""
    rng = random.Random(1)
    bits = ["hello ", "<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|im_end|>", "é\n", "<", "|", "\\", "x" * 70]
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 30)):
            role = "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, "".join(rng.choices(bits, k=rng.choice([0, 1, 5, 20, 200])))))
    return rows + [(50, 0, "system", "only this"), (51, 0, None, None), (51, 1, "assistant", None), (52, 0, "a b\n<|im_start|>", "x"),
                   (53, 0, "user", "same"), (53, 0, "user", "same"), (None, None, "assistant", "no id")]


@pytest.mark.parametrize("budget, history", [(200, 60), (60, 0), (100_000, 512)])
def test_windows_hold_every_turn_once_as_new(spark, budget, history):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    windows = chat.format_conversations(turns, budget, history)
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert len(found) == len({r[0] for r in rows})
    for conv, got in found.items():
        own = [(role or "", text or "") for name, _, role, text in rows if name == conv]
        assert [tuple(turn) for turn in got.turns] == own
        assert got.targets == [text for role, text in own if role == "assistant"]


def test_windows_keep_to_the_budget(spark):
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    windows = chat.format_conversations(turns, 300, 80, F.length("text"))
    parsed = windows.select("*", chat.parse_turns(F.col("text")).alias("turns")).collect()
    assert max(r.n_repeated for r in parsed) > 1
    for r in parsed:
        sizes = [len(turn.text) + chat.MARKUP for turn in r.turns]
        new = r.turns[r.n_repeated:]
        assert sum(sizes) <= 300 or len([t for t in new if t.role != "system"]) == 1
        system = r.window > 0 and r.turns[0].role == "system"
        assert sum(sizes[int(system):r.n_repeated]) <= 80
    with_system = {r.conv_id for r in parsed if r.window == 0 and r.turns[0].role == "system"}
    assert all(r.turns[0].role == "system" for r in parsed if r.conv_id in with_system)


def test_report_digests(spark):
    rows = [(1, 0, "user", "a<|im_end|>"), (1, 1, "assistant", "é"), (1, 2, "assistant", "<|x"), (2, 0, "user", None)]
    found = {r.conv_id: r for r in chat.formatting_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].turns_sha256 == sha256("user\na<|im_end|>\nassistant\né\nassistant\n<|x\n".encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].loss_chars) == (3, 4, 0)
    assert found[1].loss_sha256 == sha256("é<|x".encode()).hexdigest()
    assert found[2].formatted_chars == len("<|im_start|>user\n<|im_end|>\n")
    assert chat.formatting_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_columns_do_not_clash(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", 5, "x")], SCHEMA + ", window int, piece string")
    assert chat.formatting_report(turns).first().n_turns == 1
