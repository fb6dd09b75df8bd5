"""The prefix trie against one built turn by turn, and its spilling queue."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from clusterlens.llm import conversation_trie
from clusterlens.llm.conversation_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(rows: list[tuple], ids: set[int]) -> list[tuple]:
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node: tuple) -> tuple[int, int]:
        below = [totals(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *totals(node),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _made_up_talks(draw: random.Random, count: int) -> list[tuple]:
    """Turns from a few made-up words, so that many beginnings are shared."""
    return [
        (conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["hi", "é", "", None]), "clash")
        for conv in range(count)
        for turn in range(draw.randrange(1, 9))
    ]


def test_trie_matches_one_built_turn_by_turn(spark, monkeypatch):
    draw = random.Random(3)
    rows = _made_up_talks(draw, 150)
    rows += [rows[0], rows[0], (None, 1, "user", "lost", ""), (3, None, "user", "first", ""), (999, 1, "user", "x" * 70_000, "")]
    rows += [(900 + i, t, "user", f"same {t}", "") for i in range(3) for t in range(40)]
    ids = {r[0] for r in rows if r[0] is not None} | {5000, 5001}
    table = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    want = _expected(rows, ids)
    assert sorted((tuple(r) for r in prefix_trie(table, everyone).collect()), key=str) == want
    # The same with wide nodes near the root, shards below them and digests joined from many pieces.
    monkeypatch.setattr(conversation_trie, "LEAST_WIDE", 10)
    monkeypatch.setattr(conversation_trie, "TEXT", 8)
    assert sorted((tuple(r) for r in prefix_trie(table, everyone).collect()), key=str) == want


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_returns_in_order_what_it_spilled():
    draw = random.Random(1)
    queue, pushed, popped = SpillingQueue(limit=7), [], []
    for _ in range(40):
        for _ in range(5):
            pushed.append((draw.randrange(1000), draw.randrange(1000)))
            queue.push(pushed[-1])
        assert queue.peek() == min(pushed)
        popped.append(queue.pop())
        pushed.remove(popped[-1])
    rest = [queue.pop() for _ in range(len(pushed))]
    assert rest == sorted(pushed) and queue.peek() is None
