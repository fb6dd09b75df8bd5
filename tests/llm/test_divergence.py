"""The divergence of sources against sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clusterlens.llm import divergence
from clusterlens.llm.divergence import audit

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        sources = sorted(s for la, s in groups if la == lang)
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(f(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(own[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("counted", [500_000, 3])
def test_ranks_match_sums_over_all_terms(spark, monkeypatch, counted):
    monkeypatch.setattr(divergence, "COUNTED", counted)
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ab", "Ärger", "zz", "été", "Q") for b in "abcdefghij"]
    rows = [
        (i, " ".join(draw.choices(words, k=draw.randrange(30))) + " 12-ab_Cd x", draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "c", None, "é"]), "clash")
        for i in range(150)
    ]
    rows += [(1, None, "de", "a", ""), (2, "lonely words", "de", "b", ""), rows[0], rows[0], (3, "ab " * 50_000, "en", "a", "")]
    got = sorted(tuple(r) for r in audit(spark.createDataFrame(rows, SCHEMA), top=7).collect())
    assert got == _expected(rows, 3, 7)


def test_no_documents(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []
