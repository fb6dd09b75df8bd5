"""Sources and sinks: declared schemas, snapshots, quarantine, CSV and JDBC round trips."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clusterlens.plans import publish
from clusterlens.schema import INVENTORY, TABLES
from clusterlens.sources import csv, jdbc, parquet, snapshot
from clusterlens.operators import audits


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_missing_or_retyped_columns_fail_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([("a", "b")], "username string, password string").write.parquet(f"{folder}/developers.parquet")
    with pytest.raises(parquet.SchemaMismatch, match="developers.*anzianita"):
        parquet.read_table(spark, folder, "developers")
    spark.createDataFrame([("a", 1, "p", "d")], "nome string, num_repliche int, immagine string, username_developer string") \
        .write.parquet(f"{folder}/servizi.parquet")
    with pytest.raises(parquet.SchemaMismatch, match="servizi.*num_repliche"):
        parquet.read_table(spark, folder, "servizi")


def test_snapshot_round_trip_keeps_every_row(spark, odd):
    cat = parquet.load_catalog(spark, odd, INVENTORY)
    root = tempfile.mkdtemp(prefix="run-")
    folder, counts = snapshot.save_inventory_snapshot(spark, cat, root, INVENTORY)
    assert snapshot.published_snapshot(spark, root) == folder
    back = snapshot.read_snapshot(spark, folder, INVENTORY)
    for t in ["developers", "deployments", "servizi", "containers"]:
        assert _multiset(back[t]) == _multiset(cat[t]), t
    assert os.path.isdir(f"{folder}/deployments") and glob.glob(f"{folder}/deployments/by_esito=*")
    assert {r.table_name: r.row_count for r in counts.collect()} == {t: cat[t].count() for t in INVENTORY}
    # a second snapshot supersedes the first, which stays readable
    folder2, _ = snapshot.save_inventory_snapshot(spark, cat, root, ["developers"])
    assert snapshot.published_snapshot(spark, root) == folder2 and os.path.isdir(folder)


def test_partitioned_tables_keep_empty_text_apart_from_null(spark):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", "lead")], "username string, anzianita string")
    path = f"{tempfile.mkdtemp(prefix='run-')}/people"
    snapshot.write_table(df, path, snapshot.Layout(partition_by=("anzianita",)))
    assert _multiset(spark.read.parquet(path).select(*df.columns)) == _multiset(df)


def test_unpublished_snapshot_is_never_seen(spark):
    root = tempfile.mkdtemp(prefix="run-")
    assert snapshot.published_snapshot(spark, root) is None
    spark.range(3).write.parquet(f"{root}/snapshots/partial/containers")
    assert snapshot.published_snapshot(spark, root) is None


def test_published_snapshot_passes_the_audits(spark, odd):
    cat = parquet.load_catalog(spark, odd, INVENTORY)
    root = tempfile.mkdtemp(prefix="run-")
    report = {r.table_name: r for r in publish.publish_inventory_snapshot(spark, cat, root).collect()}
    for t in INVENTORY:
        assert report[t].rows_kept + report[t].rows_quarantined == report[t].rows_read
    kept = snapshot.read_snapshot(spark, snapshot.published_snapshot(spark, root), INVENTORY)
    for audit in (audits.audit_primary_keys, audits.audit_not_null, audits.audit_checks, audits.audit_types):
        assert audit(kept).count() == 0, audit.__name__
    assert report["containers"].rows_quarantined > 0


def test_csv_quotes_what_needs_quoting_and_reads_back(spark):
    rows = [("a,b", 'say "hi"', " lead", None), ("plain", "", "line\nbreak", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    folder = tempfile.mkdtemp(prefix="run-")
    path = csv.export_csv(df, folder, "report", single_file=True)
    text = open(glob.glob(f"{path}/*.csv")[0]).read()
    assert text.startswith("a,b,c,d\n")
    assert '"a,b","say ""hi"""," lead",\n' in text
    back = csv.read_csv(spark, path, df.schema).collect()
    assert back[0] == ("a,b", 'say "hi"', " lead", None)
    assert back[1] == ("plain", "", "line\nbreak", "x")
    csv.export_csv(df.limit(1), folder, "report", single_file=True)
    assert csv.read_csv(spark, path, df.schema).count() == 1
    csv.export_csv(df.limit(0), folder, "report")
    assert [r.value for r in spark.read.text(path).collect()] == ["a,b,c,d"]


def test_csv_in_many_files_has_a_header_in_each_and_keeps_the_order(spark):
    df = spark.range(0, 100, 1, 5).select((100 - F.col("id")).alias("n"), F.concat(F.lit("x "), "id").alias("t")).orderBy("n")
    path = csv.export_csv(df.repartitionByRange(4, "n").sortWithinPartitions("n"), tempfile.mkdtemp(prefix="run-"), "many")
    parts = [open(p).read().splitlines() for p in sorted(glob.glob(f"{path}/*.csv"))]
    assert len([p for p in parts if p]) == 4 and all(p[0] == "n,t" for p in parts if p)
    assert [int(line.split(",")[0]) for p in parts for line in p[1:]] == list(range(1, 101))
    assert csv.read_csv(spark, path, df.schema).count() == 100


def test_jdbc_import_reads_every_row_in_parallel(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"
    cat = parquet.load_catalog(spark, root, ["containers", "deployments"])
    for t in ["containers", "deployments"]:
        cat[t].write.option("createTableColumnTypes", jdbc.derby_column_types(t)).jdbc(url, t, "overwrite", props)
    imported = jdbc.load_jdbc(spark, url, ["containers", "deployments"], partitions=4, properties=props)
    for t in ["containers", "deployments"]:
        assert imported[t].schema == TABLES[t].struct
        assert _multiset(imported[t]) == _multiset(cat[t])
        assert imported[t].rdd.getNumPartitions() >= 2
    # The first key column of the mounts has three values only; reads still follow the row count.
    cat = parquet.load_catalog(spark, root, ["montaggi"])
    cat["montaggi"].write.option("createTableColumnTypes", jdbc.derby_column_types("montaggi")).jdbc(url, "montaggi", "overwrite", props)
    rows = cat["montaggi"].count()
    mounts = jdbc.load_jdbc(spark, url, ["montaggi"], properties=props, rows_per_read=rows // 20)["montaggi"]
    sizes = mounts.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert _multiset(mounts) == _multiset(cat["montaggi"]) and 20 <= len(sizes) <= 40 and max(sizes) < rows / 8
    preds = jdbc.balanced_predicates("k", [("a", 10), ("b", 10), ("c", 10), ("d", 10)], 2)
    assert len(preds) == 3 and "IS NULL" in preds[-1]
