"""Joins with a frequent key give what a plain join gives."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clusterlens.llm import hot_keys


def test_rows_of_a_frequent_key_are_dealt_out_and_all_matched(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SHARE", 3)
    rows = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", 1), ("cold", 1), ("alone", 2), (None, 3)], "k string, v int")
    table = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), ("unused", "d"), (None, "e")], "k string, w string")
    frequent = hot_keys.frequent_keys(rows.groupBy("k").agg(F.count("*").alias("n")), ["k"])
    assert [r.k for r in frequent.collect()] == ["hot"]
    got = hot_keys.even_join(rows, table, ["k"], frequent).select("k", "v", "w").collect()
    assert Counter(map(tuple, got)) == Counter([("hot", i, w) for i in range(500) for w in "ab"] + [("cold", 1, "c")] * 2)
