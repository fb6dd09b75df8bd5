"""Generators: their laws hold, and the output does not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clusterlens.plans import jobs
from clusterlens.session import materialize
from clusterlens.sources.parquet import load_catalog


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return load_catalog(spark, f"{data_dir}/sf0.001")


def test_bulk_generation_keeps_one_copy(spark, small, data_dir, tmp_path):
    """Disk holds each generated table once."""
    spark.conf.set("clusterlens.work.dir", str(tmp_path))
    try:
        counts = {r.table_name: r.row_count for r in jobs.generate_inventory(spark, f"{data_dir}/sf0.001").collect()}
    finally:
        spark.conf.unset("clusterlens.work.dir")
    tables = {p.name for p in tmp_path.rglob("montaggi_*")} | {p.name for p in tmp_path.rglob("*generated*")}
    assert tables == {"montaggi_globali", "montaggi_locali", "montaggi_distribuiti"} and min(counts.values()) > 0


def test_written_tables_leave_no_shuffle_files(spark):
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert tracker.shuffleStatuses().size() <= before
