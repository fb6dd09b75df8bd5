"""Near-duplicates by MinHash against the comparison of all pairs."""

from __future__ import annotations

import random

from clusterlens.llm.minhash import near_duplicates

SCHEMA = "doc_id long, text string, same string"


def _set(text: str | None, size: int) -> set:
    words = (text or "").split()
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows: list[tuple], size: int, percent: int = 80) -> dict[int, int]:
    sets = {r[0]: _set(r[1], size) for r in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def _edited(words: list[str], edits: int, draw: random.Random) -> str:
    out = list(words)
    for at in draw.sample(range(len(out)), edits):
        out[at] = f"new{draw.randrange(10**6)}"
    return " ".join(out)


def test_groups_match_the_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"w{draw.randrange(3000)}" for _ in range(80)]
        # Made-up copies on both sides of the limit: chains of edits link texts that are far apart.
        rows += [_edited(base, edits, draw) for edits in (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12)]
        rows.append(rows[-3].upper())
    rows += ["one", "ONE ", "two words", "two  words", None, "", " \n", "x" * 100_000, "été froid", "ÉTÉ froid"]
    rows = [(3 * i + 1, t, "clash") for i, t in enumerate(rows)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size=2).collect()
    want = _expected(rows, 2)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {r[0]: len(_set(r[1], 2)) for r in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert 20 < len(set(want.values())) < len(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c", ""), (5, "a b c", ""), (5, "a b c", ""), (None, "only here", ""), (7, None, "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size=2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True), (7, 7, True),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
