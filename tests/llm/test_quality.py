"""Quality rules against a direct count in Python, on small texts with odd rows."""

from __future__ import annotations

import re
from collections import Counter

from clusterlens.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def direct(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered, seen, repeated = set(), set(), 0
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, repeated, len(covered)


TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c",
    "a b c a b c",
    "a a a a a",
    "x y\nx y\n\n x y\nx y",
    "café au lait \U0001f600 # * $ % & | < >",
    "the cat sat on the mat and the cat sat on the hat " * 9,
    " ".join(f"word{i} of the" for i in range(40)),
    " ".join(f"w{i % 977}" for i in range(30_000)),
    "menu | item | " * 60,
]


def test_counts_match_a_direct_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == direct(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert got[10].kept and not got[12].kept


def test_stop_words_count_in_any_case_and_only_where_they_are_known(spark):
    plain = " ".join(f"слово{i}" for i in range(60))
    capitals = " ".join(f"THE WORD{i}" for i in range(60))
    rows = [(1, plain, "ru"), (2, plain, "en-GB"), (3, plain, None), (4, capitals, "en"), (5, capitals, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.broken_rules for r in quality.judge(docs).collect()}
    assert got == {1: [], 2: ["stop_words"], 3: ["stop_words"], 4: [], 5: []}


def test_extra_and_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, n_words string")
    out = quality.judge(docs)
    assert out.first().n_words == 2
    assert quality.judge(docs.limit(0)).count() == 0


def test_labelled_texts_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").filter("not base_failed")
    right = rows.filter("kept = (quality = 1)").count()
    assert right >= 0.95 * rows.count()
