"""The corpus pipeline: documents in, a clean and mixed training corpus out.

Each stage takes (spark, docs, folder), works on all that the one before it kept, and is written as
Parquet before the next one reads it. All but the last return the columns of `documents`; the last
adds where each document stands in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm import decontamination, mixing, quality, secrets, simhash
from clusterlens.session import materialize, new_output_dir


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own in `_row`, as ids may be missing or repeated.

    They are written with it, so that each time they are read a row has the same key.
    """
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.judge(docs).filter("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, if any has one."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, shingle=3, distance=2, key="_row").select("_row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first.select("_row").hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage of ten words or more, nor a whole shorter item."""
    rows = numbered(docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.contamination(rows, items, key="_row").filter("n_hit > 0").select("_row")
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    clean = secrets.redact(docs, new_output_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place in a mix that gives small sources more weight."""
    return mixing.mix(docs, mixing.size_weights(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_redaction),
    ("source_mixing", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
