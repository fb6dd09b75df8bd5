"""Language identification with blended-spectrum presence kernels.

Two texts are as alike as the share of character n-grams, one to three long, that both contain. The
kernel is approximated through landmark texts (Nyström), one ridge regression per language is fitted
on the resulting features, and whole batches are scored by two matrix products.

N-grams are kept as hashed presence flags of fixed size, so a text of any length takes the same room,
in the labelled sample as in a batch.

Defined cases: a null text or one without a letter is `und` with score 0; repeated rows are repeated
in the result; extra columns are ignored; an empty table gives an empty result; without any labelled
text every prediction is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.nystroem import projection, ridge

BITS = 14
UNKNOWN = "und"


def presence(text: str, longest: int = 3) -> np.ndarray:
    """Flags of the hashed n-grams of a whole text in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    flags = np.zeros(1 << BITS, dtype=np.uint8)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, longest + 1):
        if len(codes) < n:
            break
        gram = gram[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :]
        flags[(gram + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)] = 1
    return flags


@dataclass
class Model:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def margins(self, flags: np.ndarray) -> np.ndarray:
        return _kernel(flags, self.landmarks) @ self.weights


def _kernel(flags: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    x, z = flags.astype(np.float32), landmarks.astype(np.float32)
    return (x @ z.T) / np.sqrt(np.maximum(x.sum(1), 1)[:, None] * np.maximum(z.sum(1), 1)[None, :])


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 500, landmarks: int = 160, penalty: float = 0.1) -> Model:
    """Fit on about `per_language` labelled texts of each language, drawn by the hash of their key."""
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = rows.groupBy(lang).agg(F.count("*").alias("_size"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.join(F.broadcast(sizes), lang).filter(draw * F.col("_size") < per_language).select(key, text, lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [np.packbits(presence(t.as_py())).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(flags, pa.binary())], names=["id", "lang", "flags"])

    sample = drawn.select(F.col(key).cast("string"), text, lang).mapInArrow(run, "id string, lang string, flags binary").collect()
    sample.sort(key=lambda r: (r.id, r.lang, bytes(r.flags)))
    languages = sorted({r.lang for r in sample})
    if not languages:
        return Model([], np.zeros((0, 1 << BITS), np.uint8), np.zeros((0, 0)))
    flags = np.unpackbits(np.array([np.frombuffer(r.flags, np.uint8) for r in sample]), axis=1)
    label = np.array([languages.index(r.lang) for r in sample])
    share = max(1, landmarks // len(languages))
    chosen = np.concatenate([np.flatnonzero(label == i)[:share] for i in range(len(languages))])
    project = projection(_kernel(flags[chosen], flags[chosen]))
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = 1.0 / np.bincount(label, minlength=len(languages))[label]
    weights = ridge(_kernel(flags, flags[chosen]) @ project, target, balance * len(label) / len(languages), penalty)
    return Model(languages, flags[chosen], (project @ weights).astype(np.float32))


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row; the score is the best margin, scaled to 0..1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [t.as_py() for t in part.column(1)]
                # Most texts show a letter at once; only others are read to their end here.
                known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts]) & bool(model.languages)
                names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if known.any():
                    margins = model.margins(np.array([presence(t) for t, k in zip(texts, known) if k]))
                    names[known] = np.array(model.languages, dtype=object)[margins.argmax(1)]
                    scores[known] = np.clip((margins.max(1) + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", key)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training, by the checksum of its key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts)) == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(~held_out("doc_id", 3, 1)))
    return predict(docs, model).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
