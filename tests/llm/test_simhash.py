"""Fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from clusterlens.llm import simhash
from clusterlens.llm.components import components


def direct_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints, distance):
    """Smallest id reachable from each id, by visiting all neighbours."""
    left, out = set(prints), {}
    for start in sorted(prints):
        todo = [start] if start in left else []
        left.discard(start)
        while todo:
            x = todo.pop()
            out[x] = start
            near = [y for y in left if (prints[x] ^ prints[y]).bit_count() <= distance]
            left.difference_update(near)
            todo += near
    return out


def test_documents_match_direct_groups(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one two", "One Two three", "É A b c\x1cd e", "same", "same", "x " * 70_000]
    for _ in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: direct_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == direct_groups(prints, 2)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("trees, sample", [(1, 10**6), (2, 10**6), (3, 10**6), (2, 16)])
def test_tree_search_finds_every_link(spark, monkeypatch, trees, sample):
    """With the small sample, trees end early and large shards are split again."""
    monkeypatch.setattr(simhash, "LEAF", 32)
    monkeypatch.setattr(simhash, "SAMPLE", sample)
    monkeypatch.setattr(simhash, "LARGE", 64 if sample == 16 else simhash.LARGE)
    rng = random.Random(trees)
    prints = set()
    while len(prints) < 1500:
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            prints.add(x)
            for _ in range(rng.randrange(1, 4)):
                x ^= 1 << rng.randrange(64)
    rows = {i: p for i, p in enumerate(sorted(prints))}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in rows.items()]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    got = {r.node: r.component for r in components(simhash.near_links(nodes, 2, trees)).collect()}
    assert {i: got.get(i, i) for i in rows} == direct_groups(rows, 2)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 400)] + [(5000, 4000), (4000, 4500), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(400)}, 4000: 4000, 4500: 4000, 5000: 4000}
