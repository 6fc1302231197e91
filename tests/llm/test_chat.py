"""Conversations come back whole from their windows, and windows keep to the budget."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from tessella.llm.chat import chat_windows, conversation_digests

# Made-up turns; the control strings and backslashes test the escaping.
PARTS = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "\\", "\\\\<s>", "word word", "é\U0001F600", "\n", "<<SYS>>", "[\\INST]", ""]
SCHEMA = "conv_id long, turn long, role string, text string, window string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _wanted(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        loss = "".join(t for *_, role, t in own if role == "assistant")
        out[conv] = (len(own), _digest("".join(f"{role}\n{t}\n" for *_, role, t in own)), len(loss), _digest(loss))
    return out


def _got(frame):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in frame.collect()}


def test_round_trip_and_budget(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), " ".join(rng.choices(PARTS, k=rng.randint(0, 30))) or None, "x")
            for c in range(12) for t in range(rng.choice([1, 3, 60]))]
    rows += [(1, 0, "user", "again", "x")] * 3 + [(2, None, "assistant", "no number", "x")]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), budget=400, history=60).cache()
    assert _got(conversation_digests(windows)) == _wanted(rows)
    for w in windows.collect():
        new = [t for t in w.turns if not t.repeated]
        assert new and (w.n_tokens <= 400 or len(new) == 1)
    assert windows.where("exists(turns, t -> t.repeated)").count() > 0


def test_long_conversation(spark):
    rows = [(5, t, "system" if t == 0 else ("user", "assistant")[t % 2], f"turn number {t}", "x") for t in range(3000)]
    assert _got(conversation_digests(chat_windows(spark.createDataFrame(rows, SCHEMA)))) == _wanted(rows)


@pytest.mark.parametrize("n", [0, 1])
def test_few_rows(spark, n):
    rows = [(7, 0, None, None, None)][:n]
    assert _got(conversation_digests(chat_windows(spark.createDataFrame(rows, SCHEMA)))) == _wanted(rows)


def test_table(spark, sf0001):
    turns = spark.read.parquet(os.path.join(sf0001, "conversations.parquet"))
    assert _got(conversation_digests(chat_windows(turns))) == _wanted([tuple(r) for r in turns.collect()])


@pytest.mark.parametrize("words,repeated", [(300, True), (380, True), (500, False)])
def test_long_system_turns_are_repeated_where_they_fit(spark, words, repeated):
    rows = [(1, 0, "system", "rule " * words, "x")] + [(1, t, ("user", "assistant")[t % 2], f"turn {t}", "x") for t in range(1, 40)]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), budget=400, history=60)
    assert _got(conversation_digests(windows)) == _wanted(rows)
    later = [w for w in windows.collect() if "turn 39" in w.text or "turn 9" in w.text]
    assert all(("rule" in w.text) == repeated and (w.n_tokens <= 400 or sum(not t.repeated for t in w.turns) == 1) for w in later)
