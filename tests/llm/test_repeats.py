"""Removed bytes against a direct search of all windows."""

from __future__ import annotations

import random

from clusterlens.llm import repeats


def direct(docs):
    seen, out = set(), {}
    for key in sorted(docs):
        data = (docs[key] or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                removed[at : at + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(1 for i, r in enumerate(removed) if r and not (i and removed[i - 1]))
        out[key] = (len(data), sum(removed), spans, bytes(b for b, r in zip(data, removed) if not r))
    return out


def test_removed_bytes_match_a_direct_search(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé \n") for _ in range(rng.randrange(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (12, 20, 25, 60, 300)]
    docs = {1: None, 2: "", 3: "x" * 99, 4: "x" * 100, 5: "x" * 101, 6: "ab" * 700, 7: "In. " * 300, 8: "In. " * 60 + text(30)}
    for key in range(10, 90):
        parts = [rng.choice([*shared, text(5), text(40)]) for _ in range(4)]
        docs[key] = rng.choice(["", " ", "--"]).join(parts)
    docs |= {90 + i: docs[20 + i] for i in range(9)}
    docs[200] = docs[30][:-1] + "!" + docs[31]
    table = spark.createDataFrame([(k, t, 0) for k, t in docs.items()], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(table).collect()}
    assert got == direct(docs)
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_texts_without_a_key_or_under_one_key(spark):
    a, b = "".join(chr(97 + i * i % 26) + str(i) for i in range(60)), "".join(chr(65 + i * 7 % 26) + str(i * i) for i in range(60))
    docs = [(None, f"{a} tail"), (2, f"{b} longer"), (2, a), (1, None), (None, None), (3, b)]
    got = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    # In order: 1, both texts under 2 by their bytes, 3, and those without a key.
    expected = direct(dict(enumerate(["", *sorted([f"{b} longer", a]), b, "", f"{a} tail"])))
    rows = lambda values: sorted((n, removed, spans, bytes(kept)) for n, removed, spans, kept in values)
    assert rows((r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in got) == rows(expected.values())
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 1, 2, 2, 3]
