"""Chat formatting against plain Python.  All chat turns are made up for the tests."""

from __future__ import annotations

import random

from starmart.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, loss string"
PARTS = ["### ", "</turn>", "\\", "\n", ":\n", "#", " ", "user", "assistant", "é", "+", "%41"]


def expected(rows):
    turns = {}
    for conv, turn, role, text, *_ in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(said)] for conv, said in turns.items()}


def test_any_text_reads_back_as_it_was(spark):
    rng = random.Random(3)
    mixed = lambda: "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
    rows = [(k // 5, k % 5, rng.choice(["user", "assistant", "system", mixed()]), mixed(), "x", "y") for k in range(2000)]
    rows += [(-1, None, None, None, None, None), (-1, 2, "user", "same", None, None), (-1, 2, "user", "same", None, None), (None, 0, "user", "a" * 300_000, None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r["conv_id"]: r for r in chat.read_conversations(formatted).collect()}
    want = expected(rows)
    assert set(got) == set(want)
    for conv, turns in want.items():
        assert [tuple(t) for t in got[conv]["turns"]] == turns
        assert got[conv]["learned"] == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", r"C:\temp # 1", None, None), (1, 1, "assistant", "a </turn> b", None, None), (1, 2, "assistant", r"\### c", None, None)]
    (row,) = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row["formatted"] == (
        "### user:\nC:\\temp # 1\n</turn>\n### assistant:\na \\</turn> b\n</turn>\n### assistant:\n\\\\### c\n</turn>\n"
    )
    assert [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss"]] == [r"a \</turn> b", r"\\### c"]


def test_no_turns_give_no_conversations(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
