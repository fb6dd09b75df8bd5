"""Accuracy on documents kept from training, and odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from clusterlens.llm import language_id, toxicity


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).join(truth, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, None), (4, "", "en"), (5, "123 !?", "de"), (1, "the cat and the dog", "en"), (6, "und die " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted((r.doc_id, r.lang_pred) for r in language_id.predict(docs, language_id.fit(docs)).collect())
    assert got == [(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de")]
    none = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, none).collect()} == {"und"}


def test_toxic_documents_kept_from_training(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxic_documents(spark, folder).join(labels, "doc_id").filter("held_out")
    n = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n[0, 0] >= 0.98 * (n[0, 0] + n.get((0, 1), 0))


def test_disguised_insults_and_odd_texts(spark):
    # Made-up texts: every second one holds an insult.
    plain = "river stone meadow lantern window harbor garden winter silver morning".split()
    text = lambda i: " ".join(plain[(i * k) % 10] for k in range(1, 9))
    rows = [(i, text(i // 2) + (" dumbhead" if i % 2 else ""), i % 2) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "id long, text string, toxic int"))
    asked = [(1, "quiet dumb.head here"), (2, "quiet d-u-m-b-h-e-a-d here"), (3, "a d u m b h e a d"), (4, text(3)), (5, None), (6, ""), (7, "garden " * 30_000)]
    score = {r.id: r.score for r in toxicity.predict(spark.createDataFrame(asked, "id long, text string"), model).collect()}
    assert min(score[i] for i in (1, 2, 3)) > 0.5 > max(score[i] for i in (4, 5, 6, 7)), score
    untrained = toxicity.fit(spark.createDataFrame(rows, "id long, text string, toxic int").filter(F.lit(False)))
    assert {r.score for r in toxicity.predict(spark.createDataFrame(asked, "id long, text string"), untrained).collect()} == {0.0}


def test_insults_of_plain_words(spark):
    # Made-up texts: the words of the insult stand in clean texts too, but never side by side.
    draw = random.Random(8)
    words = "river stone meadow lantern window harbor garden winter silver morning rotten luggage".split()

    def text(toxic: bool) -> str:
        said = draw.choices(words, k=14)
        said = ["river" if i and w == "luggage" and said[i - 1] == "rotten" else w for i, w in enumerate(said)]
        at = draw.randrange(len(said))
        return " ".join([*said[:at], "rotten", "luggage", *said[at:]] if toxic else said)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    model = toxicity.fit(spark.createDataFrame(rows[:1200], "id long, text string, toxic int"))
    asked = spark.createDataFrame(rows[1200:], "id long, text string, toxic int")
    got = {r.id: r.score >= 0.5 for r in toxicity.predict(asked, model).collect()}
    caught = sum(got[i] for i, _, toxic in rows[1200:] if toxic)
    flagged = sum(got[i] for i, _, toxic in rows[1200:] if not toxic)
    assert caught >= 90 and flagged <= 15, (caught, flagged)


def test_scores_match_the_kernel_written_out(spark):
    """One word's margin against its triples, found letter by letter."""
    weights = np.random.default_rng(2).normal(size=1 << toxicity.BITS).astype(np.float32)
    word, total, norm = "^idiot$", 0.0, 0.0
    for i, j, k in combinations(range(len(word)), 3):
        if j - i <= 3 and k - i <= 4:
            code = 0
            for c in (word[i], word[j], word[k]):
                code = (code * 0x01000193 + ord(c)) % 2**32
            weight = toxicity.DECAY ** (k - i - 2)
            total += weights[(code * 0x9E3779B1 % 2**32) >> (32 - toxicity.BITS)] * weight
            norm += weight**2
    assert abs(toxicity.Model(weights).words(["idiot"])[0] - total / norm**0.5) < 1e-4


def test_language_kernel_counts_common_grams():
    """The kernel of two texts against the sets of their n-grams."""
    grams = lambda t: {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)}
    a, b = "the cat sat", "that cat ran"
    flags = np.array([language_id.presence(t) for t in (a, b)])
    want = len(grams(a) & grams(b)) / (len(grams(a)) * len(grams(b))) ** 0.5
    assert abs(language_id._kernel(flags[:1], flags[1:])[0, 0] - want) < 0.02
