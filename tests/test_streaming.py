"""Streaming jobs fed in several micro-batches, stopped and resumed from their checkpoints."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.plans import jobs
from clusterlens.sources.parquet import load_catalog, read_table
from clusterlens.streaming import jobs as streaming
from clusterlens.streaming.feed import feed_stream
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The small feed cut into four files in arrival order, plus a late redelivery of early events."""
    root = f"{data_dir}/sf0.001"
    feed = read_table(spark, root, "container_changes")
    ordered = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at", "change_id")))
    parts = [ordered.where(F.col("_part") == i).drop("_part") for i in range(1, 5)]
    # redelivered copies of the first part's events, arriving with the last part
    parts[3] = parts[3].unionByName(parts[0].limit(20))
    folder = tempfile.mkdtemp(prefix="run-")
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{folder}/feed/part={i}")
    return root, folder


def _run_twice(spark, folder, job, **kw):
    """Run on the first half, stop, then resume on everything from the same checkpoint."""
    paths = streaming.StreamPaths.under(tempfile.mkdtemp(prefix="run-"))
    run_dir = tempfile.mkdtemp(prefix="run-")
    _copy(spark, folder, run_dir, 2)
    job(feed_stream(spark, f"{run_dir}/landing", max_files_per_trigger=1), paths, **kw)
    _copy(spark, folder, run_dir, 4)
    return job(feed_stream(spark, f"{run_dir}/landing", max_files_per_trigger=1), paths, **kw)


def _copy(spark, folder, run_dir, upto, name="landing"):
    """Land parts 0..upto-1 as single files in the folder the stream reads."""
    os.makedirs(f"{run_dir}/{name}", exist_ok=True)
    for i in range(upto):
        out = f"{run_dir}/{name}/batch-{i}.parquet"
        if not os.path.exists(out):
            stage = f"{run_dir}/stage-{i}"
            spark.read.parquet(f"{folder}/feed/part={i}").coalesce(1).write.parquet(stage)
            shutil.copy(glob.glob(f"{stage}/*.parquet")[0], out)


def test_dedup_is_exactly_once_across_restarts(spark, landing):
    root, folder = landing
    out = _run_twice(spark, folder, streaming.run_change_dedup)
    assert_same(out, root, streaming.STREAM_CHANGE_DEDUP_SQL)


def test_late_events_are_quarantined_once(spark, landing):
    root, folder = landing
    assert_same(_run_twice(spark, folder, streaming.run_late_changes), root, streaming.STREAM_LATE_CHANGES_SQL)


def test_container_state_upserts_match_the_batch_answer(spark, landing):
    root, folder = landing
    assert_same(_run_twice(spark, folder, streaming.run_container_state), root, streaming.STREAM_CONTAINER_STATE_SQL)


def test_folded_container_state_reads_only_later_batches(spark, landing):
    root, folder = landing
    out = _run_twice(spark, folder, streaming.run_container_state, fold_every=3)
    assert_same(out, root, streaming.STREAM_CONTAINER_STATE_SQL)
    assert "(batch#" in (plan := out._jdf.queryExecution().executedPlan().toString()) and " > 2)" in plan


def test_open_windows_are_counted_from_their_own_events(spark):
    """Made-up events of one service around a watermark of 10:30: the window from 10:00 is still open."""
    at = ["09:59:59", "10:00:00", "10:29:00", "10:59:59", "11:00:00"]
    rows = [(i, "add", "web", f"2024-01-01 {t}") for i, t in enumerate([*at, at[1]])]
    rows.append(rows[1])
    events = spark.createDataFrame(rows, "change_id long, op string, nome_servizio string, t string")
    time = F.to_timestamp(F.concat("t", F.lit("Z")))
    found = streaming.open_windows(events.withColumns({"changed_at": time, "received_at": time}), "2024-01-01T10:30:00.000Z")
    counts = found.select(F.unix_seconds("window_start") % 86400 / 3600, "adds", "updates", "removes").collect()
    assert sorted(map(tuple, counts)) == [(10, 4, 0, 0), (11, 1, 0, 0)]


def test_live_counts_follow_the_feed(spark, landing):
    root, folder = landing
    cat = load_catalog(spark, root, ["containers", "servizi"])

    def job(feed, paths):
        return streaming.run_live_counts(feed, cat["containers"], paths)

    per_service, per_node = _run_twice(spark, folder, job)
    assert_same(streaming.replica_drift(cat["servizi"], per_service), root, streaming.STREAM_REPLICA_DRIFT_SQL)
    assert_same(streaming.node_load(per_node), root, streaming.STREAM_NODE_LOAD_SQL)


def test_hourly_windows_close_and_late_events_go_aside(spark, landing):
    root, folder = landing
    base = tempfile.mkdtemp(prefix="run-")
    run_dir = tempfile.mkdtemp(prefix="run-")
    _copy(spark, folder, run_dir, 4)
    feed = feed_stream(spark, f"{run_dir}/landing", max_files_per_trigger=1)
    closed, watermark = streaming.run_changes_hourly(
        feed, streaming.StreamPaths.under(f"{base}/h"), streaming.StreamPaths.under(f"{base}/l")
    )
    assert watermark is not None and closed.count() > 0
    full = closed.unionByName(streaming.open_windows(read_table(spark, root, "container_changes"), watermark))
    assert_same(full, root, streaming.STREAM_CHANGES_HOURLY_SQL)
    late = spark.read.schema(streaming.LATE_SCHEMA).parquet(f"{base}/l/output")
    assert_same(late, root, streaming.STREAM_LATE_CHANGES_SQL)


@pytest.mark.parametrize(
    "job, expected",
    [
        (jobs.stream_change_dedup, streaming.STREAM_CHANGE_DEDUP_SQL),
        (jobs.stream_changes_hourly, streaming.STREAM_CHANGES_HOURLY_SQL),
        (jobs.stream_container_state, streaming.STREAM_CONTAINER_STATE_SQL),
    ],
)
def test_jobs_resume_in_their_configured_folder(spark, landing, job, expected):
    root, folder = landing
    run_dir = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("clusterlens.stream.dir", f"{run_dir}/streams")
    try:
        _copy(spark, folder, run_dir, 2, "container_changes.parquet")
        job(spark, run_dir)
        _copy(spark, folder, run_dir, 4, "container_changes.parquet")
        assert_same(job(spark, run_dir), root, expected)
        # once more without new events
        assert_same(job(spark, run_dir), root, expected)
    finally:
        spark.conf.unset("clusterlens.stream.dir")


def test_transitions_compare_with_what_was_known(spark):
    """Made-up events: a container moves, another gets an old event again, a third is removed at once."""
    schema = "nome string, nome_servizio string, d struct<seq: long, op: string, hostname_nodo: string>"
    known = [("a", "web", (1, "add", "n1")), ("a", "web", (2, "update", "n2")), ("b", "web", (5, "add", "n1")), ("z", "web", (1, "add", "n1"))]
    events = [("a", "web", (3, "update", "n3")), ("b", "web", (4, "add", "n9")), ("c", "web", (1, "remove", "n1"))]
    found = streaming.transitions(spark.createDataFrame(events, schema), spark.createDataFrame(known, schema))
    shown = found.select("nome", "first", "old_present", "old_host", "new_present", "new_host").collect()
    assert sorted(map(tuple, shown)) == [("a", False, True, "n2", True, "n3"), ("c", True, None, None, False, None)]


def test_live_counts_read_and_move_containers_once(spark):
    """Made-up containers: one on two hosts with a repeated row, one without a host, one moved and one removed by events."""
    rows = [("a", "web", "n1"), ("a", "web", "n2"), ("a", "web", "n2"), ("b", "web", None), ("c", "web", "n1"), ("c", "web", "n3"), ("d", "db", "n1")]
    containers = spark.createDataFrame(rows, "nome string, nome_servizio string, hostname_nodo string")
    tr = spark.createDataFrame([("c", "web", "n2", True), ("d", "db", None, False)], "nome string, nome_servizio string, new_host string, new_present boolean")
    counts = streaming.host_counts(containers, tr)
    # One shuffle brings a container's rows together, one adds up the counts.
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    found = {(r.hostname_nodo, r.nome_servizio): (r["keys"], r.live) for r in counts.collect()}
    assert found == {("n1", "web"): (1, 1), ("n2", "web"): (2, 1), (None, "web"): (1, 1)}
