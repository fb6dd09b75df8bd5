"""Toxicity scoring with a gapped subsequence kernel.

Two words are alike when they share ordered letter triples, also with other characters in between;
each skipped character lowers a triple's weight, so `idxiot` stays close to the plain word. Signs other
than letters and digits, as in `i-d-i-o-t`, are left out beforehand. A support vector machine on Nyström features of landmark words tells insults from other words.

Only documents carry labels, and an insult takes one word of many, so examples are drawn from the
sentences of labelled documents: words that recur in toxic ones and hardly elsewhere against words of
clean ones. Insults of plain words show in pairs of neighbours within a sentence: pairs of words that do not
tell by themselves, but recur together in toxic sentences of different wording. Where training finds such
pairs, the machine learns them beside single words and looks at all pairs of a text. A document is judged by its three worst words or pairs and its length, since a long text holds
some doubtful words by chance; a logistic regression on labelled documents turns these into a score.

The machine is linear in the triples' weights, so it is sent out as one weight per hashed triple.

Defined cases: null, empty and blank texts get the lowest score; repeated rows are repeated in the
result; extra columns are ignored; an empty table gives an empty result; without toxic examples every
score is 0.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.language_id import held_out
from clusterlens.llm.nystroem import projection, support_vector_machine

BITS = 16
DECAY = 0.6
#: Places of the second and third letter after the first, with the characters they skip.
STEPS = [(j, k, DECAY ** (k - 2)) for j in range(1, 4) for k in range(j + 1, 5)]
LONGEST = 24
SIGNS = re.compile(r"[\W_]+")
SENTENCE = re.compile(r"[.!?;:\n]+")
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples of each word and their weights, in rows of unit length."""
    framed = np.array([f"^{w}$" for w in words], dtype=f"U{LONGEST + 2}")
    codes = framed.view(np.uint32).reshape(len(words), LONGEST + 2)
    found, weights = [], []
    for j, k, weight in STEPS:
        a, b, c = codes[:, :-k], codes[:, j : j - k], codes[:, k:]
        hashed = ((a * np.uint32(0x01000193) + b) * np.uint32(0x01000193) + c) * np.uint32(0x9E3779B1)
        found.append(hashed >> np.uint32(32 - BITS))
        weights.append(np.where(c > 0, np.float32(weight), np.float32(0)))
    weight = np.concatenate(weights, axis=1)
    return np.concatenate(found, axis=1), weight / np.maximum(np.sqrt((weight**2).sum(1, keepdims=True)), 1e-6)


def units(text: str | None) -> set[str]:
    """The distinct words of a whole text in lower case; letters set apart by blanks form one word.

    Longer words are cut into overlapping pieces, so that none of their triples is lost.
    """
    lower = (text or "").lower()
    out = {w if w.isalnum() else SIGNS.sub("", w) for w in set(lower.split())}
    out.update(SIGNS.sub("", m) for m in SPACED.findall(lower))
    out.discard("")
    for word in [w for w in out if len(w) > LONGEST]:
        out.discard(word)
        out.update(word[at : at + LONGEST] for at in range(0, len(word) - 4, LONGEST - 10))
    return out


def neighbours(text: str | None) -> dict[str, str]:
    """Each pair of neighbouring words within a sentence, with the words around one place where it stands."""
    out = {}
    for sentence in SENTENCE.split((text or "").lower()):
        words = ["", *filter(None, (w if w.isalnum() else SIGNS.sub("", w) for w in sentence.split())), ""]
        for before, a, b, after in zip(words, words[1:], words[2:], words[3:]):
            out[f"{a[: LONGEST // 2 - 1]} {b[: LONGEST // 2]}"] = f"{before} {after}"
    return out


@dataclass
class Model:
    weights: np.ndarray
    scale: np.ndarray | None = None
    pairs: bool = False

    def units(self, text: str | None) -> set[str]:
        return units(text) | neighbours(text).keys() if self.pairs else units(text)

    def words(self, words: list[str]) -> np.ndarray:
        out = np.empty(len(words), dtype=np.float32)
        for at in range(0, len(words), 20_000):
            found, weight = triples(words[at : at + 20_000])
            out[at : at + 20_000] = np.einsum("ij,ij->i", self.weights[found], weight)
        return out

    def texts(self, texts: list[str | None]) -> np.ndarray:
        """Per text the margins of its three worst distinct words and the logarithm of their number.

        A missing word counts as a plain one, which has the margin -1.
        """
        each = [self.units(t) for t in texts]
        distinct = list(set().union(*each))
        score = dict(zip(distinct, self.words(distinct).tolist())) if distinct else {}
        return np.array([[*(heapq.nlargest(3, map(score.__getitem__, w)) + [-1.0] * 3)[:3], np.log1p(len(w))] for w in each])

    def probability(self, measures: np.ndarray) -> np.ndarray:
        if self.scale is None:
            return np.zeros(len(measures))
        return 1 / (1 + np.exp(-np.clip(_expand(measures) @ self.scale, -50, 50)))


def _expand(measures: np.ndarray) -> np.ndarray:
    margins, size = np.clip(measures[:, :3], -1.5, 1.5), measures[:, 3:]
    return np.hstack([np.ones_like(size), margins, size, margins * size, margins[:, :1] ** 2])


def logistic(features: np.ndarray, label: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty for texts that are told apart fully."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        curve = features.T @ (features * (p * (1 - p))[:, None]) + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, features.T @ (label - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w


def _examples(labelled: DataFrame, positives: int, negatives: int) -> tuple[dict[str, int], list[str]]:
    """Telling words of toxic texts with the number of texts that have them, and words of clean texts drawn by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = sorted(units(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([toxic] * len(words), pa.int32())], names=["word", "toxic"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}, []
    seen = labelled.select("toxic", "text").mapInArrow(run, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    rate = (F.col("bad") / totals.toxic) / ((F.col("good") + 0.5) / totals.clean)
    telling = seen.filter((F.col("bad") >= 3) & (rate > 20)).orderBy(F.desc("bad"), "word").limit(positives)
    plain = seen.filter("good > 0 and bad <= good").orderBy(F.xxhash64("word"), "word").limit(negatives)
    return {r.word: r.bad for r in telling.collect()}, [r.word for r in plain.collect()]


def _pair_examples(labelled: DataFrame, telling: set[str], positives: int, negatives: int) -> tuple[dict[str, int], list[str]]:
    """Telling pairs of words that do not tell alone, with the number of their surroundings, and pairs of clean texts.

    Copies of one text repeat its pairs in the same surroundings, which count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {p: around for p, around in neighbours(text.as_py()).items() if telling.isdisjoint(p.split())}
                columns = [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.string()), pa.array([toxic] * len(found), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["pair", "around", "toxic"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}, []
    seen = labelled.select("toxic", "text").mapInArrow(run, "pair string, around string, toxic int").groupBy("pair").agg(
        F.countDistinct(F.when(F.col("toxic") == 1, F.col("around"))).alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    ).persist()
    rate = (F.col("bad") / totals.toxic) / ((F.col("good") + 0.5) / totals.clean)
    # A pair has to recur in a fiftieth of toxic texts: there are many more pairs than words to recur by chance.
    found = seen.filter((F.col("bad") >= max(5, totals.toxic / 50)) & (rate > 20)).orderBy(F.desc("bad"), "pair").limit(positives).collect()
    plain = seen.filter("good > 0 and bad <= good").orderBy(F.xxhash64("pair"), "pair").limit(negatives).collect() if found else []
    seen.unpersist()
    return {r.pair: r.bad for r in found}, [r.pair for r in plain]


def fit(labelled: DataFrame, max_texts: int = 12_000, positives: int = 1500, negatives: int = 6000, landmarks: int = 600) -> Model:
    """Fit on (id, text, toxic) rows, at most `max_texts` of them, drawn by the hash of their id."""
    drawn = labelled.filter("toxic is not null").select("id", F.col("toxic").cast("int").alias("toxic"), "text")
    ids = drawn.select("id").orderBy(F.xxhash64("id"), "id").limit(max_texts)
    sample = drawn.join(ids, "id", "left_semi").persist()
    # Three quarters give the words, the others set the scale.
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4))
    seen, plain = _examples(sample.filter(part != 0), positives, negatives)
    joined, usual = _pair_examples(sample.filter(part != 0), set(seen), positives, negatives // 2)
    if joined:
        seen = dict(sorted((seen | joined).items(), key=lambda x: (-x[1], x[0])))
        # By turns, so that the landmarks come from both.
        plain = [w for both in zip_longest(usual, plain[: negatives - len(usual)]) for w in both if w]
    model, bad = Model(np.zeros(1 << BITS, dtype=np.float32), pairs=bool(joined)), list(seen)
    if bad:
        # The kernel sees inserted characters as gaps; a few such spellings set the weight of gaps.
        spread = [w[: len(w) // 2] + mark + w[len(w) // 2 :] for w in bad for mark in ("x", "1")]
        half = min(landmarks // 2, len(bad))
        chosen = bad[:half] + plain[: landmarks - half]
        found, weight = triples(chosen)
        # One row per triple that a landmark has, and an empty one for all others.
        used = np.unique(found)
        place = np.full(1 << BITS, len(used))
        place[used] = np.arange(len(used))
        dense = np.zeros((len(used) + 1, len(chosen)), dtype=np.float32)
        for i in range(len(chosen)):
            np.add.at(dense[:, i], place[found[i]], weight[i])
        project = projection(dense.T @ dense)
        near: list[str] = []
        for last in (False, True):
            clean = plain + near
            features = _kernel(bad + spread + clean, place, dense) @ project
            sign = np.repeat([1.0, -1.0], [len(bad) + len(spread), len(clean)])
            # Insults recur; a word of few toxic texts may be there by chance and weighs little.
            balance = np.full(len(sign), 2000 / max(1, len(clean)))
            often = np.array([seen[w] for w in bad] + [seen[w] for w in bad for _ in range(2)], dtype=float)
            balance[: len(often)] = 2000 * often / often.sum()
            model.weights[used] = dense[:-1] @ (project @ support_vector_machine(features, sign, balance))
            del features
            # Once more with the words of clean texts that look most like insults.
            near = near if last else _lookalikes(sample.filter((part != 0) & (F.col("toxic") == 0)), model, negatives)
        rows = measure(sample.filter(part == 0), model).join(sample.select("id", "toxic").distinct(), "id").collect()
        if rows:
            model.scale = logistic(_expand(np.array([r.measures for r in rows])), np.array([float(r.toxic) for r in rows]))
    sample.unpersist()
    return model


def _kernel(words: list[str], place: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """Kernel values of words against the landmarks, the columns of `dense`; `place` gives each triple's row."""
    out = np.empty((len(words), dense.shape[1]), dtype=np.float32)
    for at in range(0, len(words), 200):
        found, weight = triples(words[at : at + 200])
        out[at : at + 200] = np.einsum("ijk,ij->ik", dense[place[found]], weight)
    return out


def _lookalikes(clean: DataFrame, model: Model, most: int) -> list[str]:
    """Words of clean texts on the wrong side of the machine, worst first."""
    sent = clean.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(set().union(*[sent.value.units(t.as_py()) for t in batch.column(0)]))
            margin = sent.value.words(words)
            near = np.flatnonzero(margin > 0)
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in near], pa.string()), pa.array(margin[near], pa.float64())], names=["word", "margin"])

    found = clean.select("text").mapInArrow(run, "word string, margin double").distinct()
    return [r.word for r in found.orderBy(F.desc("margin"), "word").limit(most).collect()]


def _by_batch(docs: DataFrame, model: Model, value, kind: str, name: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = value(sent.value, sent.value.texts(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.tolist())], names=["id", name])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(run, f"id long, {name} {kind}")


def measure(docs: DataFrame, model: Model) -> DataFrame:
    """(id, measures) for every (id, text) row: what the score is made from."""
    return _by_batch(docs, model, lambda _, found: found, "array<double>", "measures")


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(id, score) for every (id, text) row."""
    return _by_batch(docs, model, Model.probability, "double", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = fit(docs.join(labels.filter(~held_out("id", 5, 0)), "id"))
    return predict(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
