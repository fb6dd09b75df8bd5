"""The mix keeps every row and stays within one block of its weights."""

from __future__ import annotations

from collections import Counter

import pytest

from clusterlens.llm import mixing


WEIGHTS = [
    {"a": 5.0, "b": 3.0, "c": 2.0},
    {"a": 1.0},
    {f"s{i}": 1.0 + i * i for i in range(13)},
    # shares that no short cycle holds, one of them far below a thousandth
    {"a": 2**0.5, "b": 3**0.5, "c": 0.0123, "d": 0.0007},
]


@pytest.mark.parametrize("weights", WEIGHTS)
def test_every_source_stays_within_one_block_of_its_weight(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "STRIDES", 3)
    total, slots = sum(weights.values()), 5000
    table = [(s, w, int(slots * w / total) + 1) for s, w in weights.items()]
    found = mixing.block_slots(spark.createDataFrame(table, "source string, weight double, blocks long")).collect()
    rows = sorted(found, key=lambda r: r.slot)
    assert len(rows) == sum(n for _, _, n in table)
    assert [r.slot for r in rows[:slots]] == list(range(slots))
    done = Counter()
    for t, r in enumerate(rows[:slots], 1):
        assert r.block == done[r.source]
        done[r.source] += 1
        assert all(abs(done[s] - t * w / total) < 1 for s, w in weights.items())


def test_sources_that_run_out_leave_the_others_their_weights(spark):
    table = [("long", 1.0, 40), ("short", 8.0, 5), ("absent", 1.0, 0)]
    rows = mixing.block_slots(spark.createDataFrame(table, "source string, weight double, blocks long")).collect()
    assert len({r.slot for r in rows}) == len(rows) == 45
    assert all(10 * r.block <= r.slot < 10 * (r.block + 1) for r in rows if r.source == "long")


def test_rows_are_kept_once_in_blocks_of_equal_length(spark):
    rows = [(i, "big" if i % 3 else "small", "x" * (i % 50)) for i in range(2000)]
    rows += [(5000, None, "abc"), (5001, None, None), (5002, "big", ""), (7, "big", "x" * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mixing.mix(docs, mixing.size_weights(docs), block_chars=500).collect()
    assert Counter((r.doc_id, r.source, r.text) for r in out) == Counter(rows)
    # each source is laid out end to end, without gaps or overlaps
    for source in ("big", "small", None):
        at = sorted((r.block * 500 + r.block_offset, len(r.text or "")) for r in out if r.source == source)
        assert at[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(at, at[1:]))
    assert len({(r.source, r.block) for r in out}) == len({r.slot for r in out})


def test_blocks_grow_with_the_corpus_and_rows_without_ids_are_spread(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 4)
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 10)
    docs = spark.createDataFrame([(None, "a", chr(97 + i) * 500_000) for i in range(20)], "doc_id long, source string, text string")
    out = sorted(mixing.mix(docs, mixing.size_weights(docs)).collect(), key=lambda r: (r.block, r.block_offset))
    assert [(r.block, r.block_offset) for r in out] == [(i // 5, i % 5 * 500_000) for i in range(20)]
    assert sorted(r.text[0] for r in out) == [chr(97 + i) for i in range(20)]


def test_empty_table_and_missing_weight(spark):
    docs = spark.createDataFrame([(1, "a", "t", 5)], "doc_id long, source string, text string, slot long")
    assert mixing.mix(docs.limit(0), mixing.size_weights(docs.limit(0))).count() == 0
    other = spark.createDataFrame([("b", 1.0)], "source string, weight double")
    with pytest.raises(Exception, match="no weight for source a"):
        mixing.mix(docs, other).collect()
