"""The stages in order: what each removes or changes, and that clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from clusterlens.llm import decontamination, quality, secrets


def test_stages_take_effect_and_keep_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    given = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    rows = {r.doc_id: r for r in out.collect()}
    assert set(given.columns) <= set(out.columns) and len(rows) == out.count()
    assert quality.judge(given).filter("kept").count() > len(rows) > 300
    texts = {r.doc_id: r.text for r in given.collect()}
    assert all(r.text == texts[i] or "[SECRET]" in r.text for i, r in rows.items())
    assert not any(secrets.find(r.text, secrets.RULES[1:3]) for r in rows.values())
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontamination.contamination(out, items).filter("n_hit > 0").count() == 0


def test_missing_and_repeated_ids_neither_lose_nor_keep_copies(spark, tmp_path):
    # texts made up for the test: words that no two texts share
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (2, text("d")), (2, text("e")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.near_duplicates(spark, docs, "")
    kept = [(None, text("a")), (None, text("b")), (1, text("c")), (2, text("d")), (2, text("e"))]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(kept, key=str)

    items = spark.createDataFrame([("x", text("a")), ("y", text("d"))], "item_id string, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.benchmark_decontamination(spark, out, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted([kept[1], kept[2], kept[4]], key=str)
