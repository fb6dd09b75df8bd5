"""Phrase and proximity matches against a direct search of every window."""

from __future__ import annotations

import random
import re

from clusterlens.llm import decontamination as decon


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text, items, size=10):
    found, hit, names = split(text), set(), set()
    for name, body in items:
        words = split(body)
        n = min(size, len(words))
        windows = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
        for i in range(len(found) - n + 1):
            if tuple(found[i : i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(found), len(hit), sorted(names)


def case():
    rng = random.Random(3)
    pick = lambda n: " ".join(rng.choice(["the", "of", "Été", "a", "b9", *(f"w{i}" for i in range(60))]) for _ in range(n))
    items = [(i, pick(rng.choice([3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(100, items[0][1]), (101, ""), (102, None), (103, "the"), (104, "the of the of the of the of the of the of the")]
    texts = [None, "", "...", "the", "of", pick(20_000)]
    for _, body in items[:30]:
        cut = body.split()[rng.randrange(3) :]
        texts.append(f"{pick(7)} {'-'.join(cut).upper() if rng.random() < 0.5 else ', '.join(cut)} {pick(5)} {' '.join(cut)}")
    texts.append("of the " * 40)
    return items, texts


def test_contamination_matches_a_direct_search(spark, monkeypatch):
    items, texts = case()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: direct(t, items) for i, t in enumerate(texts)}
    rows = decon.contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
    assert sum(1 for _, n, _ in expected.values() if n) >= 15
    assert decon.contamination(docs.limit(0), bench).count() == 0
    assert decon.contamination(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
    # the same in small shards, with a test set that has to be sent in blocks
    monkeypatch.setattr(decon, "BLOCK_WORDS", 60)
    monkeypatch.setattr(decon, "SHARD_WORDS", 100)
    rows = decon.contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x x blue"), (2, "blue red"), (3, "red " + "x " * 9 + "blue")], "doc_id long, text string")
    items = decon.item_terms(spark.createDataFrame([(1, "Red blue")], "item_id long, text string"))
    found = decon.proximity_matches(decon.build_index(docs), items, reach=4)
    assert {r.doc for r in found.collect()} == {1, 2}


def test_rows_without_an_id_or_under_one_id_are_judged_by_themselves(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, f"x {passage}"), (None, "clean"), (7, passage), (7, "clean"), (8, "short item")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), (None, "short item"), (3, "short item")], "item_id long, text string")
    rows = decon.contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in rows) == [(0, 1, 0, []), (0, 11, 10, []), (7, 1, 0, []), (7, 10, 10, []), (8, 2, 2, ["3"])]
