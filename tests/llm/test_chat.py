"""Formatted conversations read back exactly. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from clusterlens.llm import chat

PARTS = st.sampled_from([*chat.CONTROL, chat.JOINER, "<", "|", "[", "s>", "a", " "])


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=8).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROL)


def test_conversations_read_back(spark):
    rows = [
        (1, 1, "assistant", "<|end|> é \U0001f600 </s>"), (1, 0, "user", "hi"), (1, 2, None, None), (1, 3, "assistant", ""),
        (2, None, "system", "be kind"), (2, 0, "assistant", "[INST]"), (2, 0, "assistant", "[INST]"), (3, 0, "user", "long " * 50_000),
        (4, 0, "assistant<|text|>", "x"), (5, 0, "assistant", " " * 1_000_000 + "\n" * 1_000_000 + "end"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, ids int")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for conv, r in got.items():
        own = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.format_turns(turns.limit(0))).count() == 0
