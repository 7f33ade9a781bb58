"""Windows give every turn back once and stay within their size."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from relaywatch.llm import chat


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations; some texts hold the template's control strings."""
    pick = random.Random(2)
    bits = ["<s>", "</s>", "<\\s>", "<\\\\/s>", "\\", "<n>", "\n", "é", "word ", "[INST]", "<"]
    rows = []
    for conv_id in range(40):
        for turn in range(pick.randrange(1, 60 if conv_id % 9 == 0 else 7)):
            role = ("system" if conv_id % 3 else "user") if turn == 0 else ["assistant", "user"][turn % 2 == 0]
            rows.append((conv_id, turn, role, "".join(pick.choices(bits, k=pick.randrange(60)))))
    rows += [(50, None, "assistant", "a"), (50, 0, None, None), (51, 0, "a\n<n>", "x"), (51, 1, "assistant", "w " * 9000)]
    return rows


def test_round_trip(spark, talks, monkeypatch):
    df = spark.createDataFrame([(*row, "clash") for row in talks], "conv_id long, turn long, role string, text string, window string")
    for tokens in (1024, 100):
        monkeypatch.setattr(chat.format_conversations, "__defaults__", (tokens, 30, 4))
        rows = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
        assert set(rows) == {row[0] for row in talks}
        for conv_id, row in rows.items():
            turns = [(role or "", text or "") for c, _, role, text in talks if c == conv_id]
            loss = "".join(text for role, text in turns if role == "assistant")
            assert row.n_turns == len(turns)
            assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
            assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_windows(spark, talks):
    df = spark.createDataFrame(talks, "conv_id long, turn long, role string, text string").where("conv_id < 40")
    windows = chat.format_conversations(df, 120, 30, 4).collect()
    assert len(windows) > 60
    for row in windows:
        turns = row.text.split("</s>")[:-1]
        assert all(turn.startswith("<s>") for turn in turns) and len(turns) > row.repeated
        tokens = sum(len(re.findall(r"\w+|[^\w\s]", turn)) for turn in turns)
        assert tokens <= 2 * 120 or len(turns) - row.repeated == 1
        if row.window and row.conv_id % 3:
            assert turns[0].startswith("<s>system\n")


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(df).collect() == []
