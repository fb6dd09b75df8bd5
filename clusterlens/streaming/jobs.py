"""Streaming jobs over the container change feed.

Each job reads the feed as a stream, keeps its progress in a checkpoint folder and writes to an
output folder, so a restart resumes where the last committed micro-batch ended: file sinks
commit through their own metadata log, and foreachBatch writers key every write by batch id,
so a replayed batch overwrites its own output instead of adding to it. The run functions use
an available-now trigger (process what has arrived, then stop); the same plans run unchanged
under a processing-time trigger.

- Redelivered events are identical copies; they are dropped by change_id, remembered for as
  long as an event may be late (three days of arrival time).
- A container's deciding event is its greatest (seq, changed_at, change_id). That is a max,
  so redeliveries and late arrivals cannot overwrite a newer event and need no extra state.
- Live counts per service and per node are kept incrementally: each micro-batch compares its events
  with the deciding events known before, and folds the transitions of containers whose deciding event
  changed into one table of counts, one version per batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.functions.columns import union_all
from clusterlens.sources.snapshot import read_marks
from clusterlens.streaming.feed import (
    FEED_SCHEMA,
    ON_TIME,
    REMEMBER,
    VALID_OPS,
    is_late,
    normalized,
    run_until_caught_up,
)


@dataclass(frozen=True)
class StreamPaths:
    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> StreamPaths:
        return cls(f"{folder.rstrip('/')}/output", f"{folder.rstrip('/')}/checkpoint")


def _available_now(writer, paths: StreamPaths):
    return writer.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True)


# ---------------------------------------------------------------------------------------------
# Exactly-once delivery and late-event quarantine


def deduplicated(feed: DataFrame) -> DataFrame:
    """One row per change_id, op normalised; ids are remembered for three days of arrival time."""
    return normalized(feed.withWatermark("received_at", REMEMBER).dropDuplicatesWithinWatermark(["change_id"]))


def run_change_dedup(feed: DataFrame, paths: StreamPaths) -> DataFrame:
    run_until_caught_up(
        _available_now(deduplicated(feed).writeStream.format("parquet").option("path", paths.output), paths).start()
    )
    return feed.sparkSession.read.schema(FEED_SCHEMA).parquet(paths.output)


LATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("nome_servizio", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("delay_seconds", T.LongType()),
    ]
)


def late_events(feed: DataFrame) -> DataFrame:
    """Events received more than an hour after they happened, once each, with their delay."""
    late = deduplicated(feed.where(is_late()))
    delay = F.expr("(unix_micros(received_at) - unix_micros(changed_at)) div 1000000")
    return late.select("change_id", "nome", "nome_servizio", "op", "changed_at", "received_at", delay.alias("delay_seconds"))


def run_late_changes(feed: DataFrame, paths: StreamPaths) -> DataFrame:
    run_until_caught_up(
        _available_now(late_events(feed).writeStream.format("parquet").option("path", paths.output), paths).start()
    )
    return feed.sparkSession.read.schema(LATE_SCHEMA).parquet(paths.output)


# ---------------------------------------------------------------------------------------------
# Hourly counts per service


HOURLY_SCHEMA = "nome_servizio string, window_start timestamp, adds bigint, updates bigint, removes bigint"


def _counts(df: DataFrame) -> list:
    return [F.count_if(F.col("op") == op).alias(f"{op}s") for op in VALID_OPS]


def counted_events(feed: DataFrame) -> DataFrame:
    """On-time events with a known op, once per change_id, watermarked on change time.

    On-time events arrive within an hour of happening, so a one-hour watermark on change time
    never drops one, and a window closes an hour after its end."""
    on_time = normalized(feed.where(~is_late())).where(F.col("op").isin(*VALID_OPS))
    return on_time.withWatermark("changed_at", ON_TIME).dropDuplicatesWithinWatermark(["change_id"])


def hourly_windows(feed: DataFrame) -> DataFrame:
    return (
        counted_events(feed)
        .groupBy(F.window("changed_at", "1 hour"), "nome_servizio")
        .agg(*_counts(feed))
        .select("nome_servizio", F.col("window.start").alias("window_start"), "adds", "updates", "removes")
    )


def run_changes_hourly(feed: DataFrame, paths: StreamPaths, late_paths: StreamPaths) -> DataFrame:
    """Emit each hourly window once the watermark has passed it; route late events aside.

    Returns the closed windows plus provisional counts for the windows still open when the
    stream caught up (their events are after the watermark, so counting them directly is exact
    for what has arrived).
    """
    spark = feed.sparkSession
    late_query = _available_now(
        late_events(feed).writeStream.format("parquet").option("path", late_paths.output), late_paths
    ).start()
    query = _available_now(
        hourly_windows(feed).writeStream.outputMode("append").format("parquet").option("path", paths.output), paths
    ).start()
    run_until_caught_up(query)
    run_until_caught_up(late_query)
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(paths.output)
    watermark = (query.lastProgress or {}).get("eventTime", {}).get("watermark")
    return closed, watermark


def open_windows(events: DataFrame, watermark: str | None) -> DataFrame:
    """Counts of the windows a stream has not closed yet, from the same events read as a batch."""
    if watermark is not None:
        # An open window began less than an hour before the watermark, so the scan can skip older events.
        events = events.where(F.col("changed_at") > F.to_timestamp(F.lit(watermark)) - F.expr("INTERVAL 1 HOUR"))
    on_time = normalized(events.dropDuplicates(["change_id"]).where(~is_late())).where(F.col("op").isin(*VALID_OPS))
    windows = on_time.groupBy(F.window("changed_at", "1 hour"), "nome_servizio").agg(*_counts(events))
    if watermark is not None:
        windows = windows.where(F.col("window.end") > F.to_timestamp(F.lit(watermark)))
    return windows.select("nome_servizio", F.col("window.start").alias("window_start"), "adds", "updates", "removes")


# ---------------------------------------------------------------------------------------------
# Tables with one version per batch


def _latest_version(spark: SparkSession, folder: str, before: int = 1 << 62) -> Row | None:
    """batch_id and path of the newest version that a batch earlier than `before` published."""
    marks = read_marks(spark, f"{folder}/_versions", "batch_id long, path string")
    return None if marks is None else marks.where(F.col("batch_id") < before).orderBy(F.desc("batch_id")).first()


def _publish_version(spark: SparkSession, folder: str, batch_id: int, path: str) -> None:
    """Make a version readable, once all of it is written."""
    mark = spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
    mark.coalesce(1).write.mode("append").json(f"{folder}/_versions")


# ---------------------------------------------------------------------------------------------
# Current state per container


DECIDING = ["seq", "changed_at", "change_id", "op", "stato", "hostname_nodo"]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("nome", T.StringType()),
        T.StructField("nome_servizio", T.StringType()),
        T.StructField("stato", T.StringType()),
        T.StructField("hostname_nodo", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("removed", T.BooleanType()),
    ]
)


def deciding_events(feed: DataFrame) -> DataFrame:
    """Each container key's greatest (seq, changed_at, change_id) event."""
    events = normalized(feed).where(F.col("op").isin(*VALID_OPS))
    return events.groupBy("nome", "nome_servizio").agg(F.max(F.struct(*DECIDING)).alias("d"))


def _state_rows(df: DataFrame, *more: str) -> DataFrame:
    removed = F.col("d.op") == "remove"
    return df.select(
        "nome",
        "nome_servizio",
        F.when(~removed, F.col("d.stato")).alias("stato"),
        F.when(~removed, F.col("d.hostname_nodo")).alias("hostname_nodo"),
        F.col("d.seq").alias("seq"),
        F.col("d.changed_at").alias("changed_at"),
        removed.alias("removed"),
        F.col("d").alias("d"),
        *more,
    )


def run_container_state(feed: DataFrame, paths: StreamPaths, fold_every: int = 50) -> DataFrame:
    """Upsert each micro-batch's changed keys into the state table, one update file set per batch.

    After every `fold_every` batches the update sets are folded into one table with a row per key, so
    that reading the state costs as much after a year of batches as after a day.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _add_updates(_state_rows(batch), paths.output, batch_id, fold_every)

    run_until_caught_up(
        _available_now(deciding_events(feed).writeStream.outputMode("update").foreachBatch(upsert), paths).start()
    )
    return current_container_state(feed.sparkSession, paths.output)


def _add_updates(rows: DataFrame, folder: str, batch_id: int, fold_every: int) -> None:
    """Write one batch's update set, and fold all sets if it is their turn."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch_id}")
    if (batch_id + 1) % fold_every == 0:
        # A repeated batch folds into a folder of its own, so what readers have open stays whole.
        folded = f"{folder}/folded/{batch_id}-{uuid.uuid4().hex[:12]}"
        _newest_rows(spark, folder).write.parquet(folded)
        _publish_version(spark, folder, batch_id, folded)


def _update_rows(spark: SparkSession, folder: str, before: int = 1 << 62) -> DataFrame:
    """The folded table and the update sets after it, of batches earlier than `before`."""
    rows = spark.read.parquet(f"{folder}/updates").where(F.col("batch") < before)
    folded = _latest_version(spark, folder, before)
    if folded is None:
        return rows.drop("batch")
    kept = spark.read.parquet(folded.path)
    return rows.where(F.col("batch") > folded.batch_id).select(*kept.columns).unionByName(kept)


def _newest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the row with the greatest deciding event."""
    rows = _update_rows(spark, folder)
    best = rows.groupBy("nome", "nome_servizio").agg(F.max(F.struct("d", *STATE_SCHEMA.names[2:])).alias("b"))
    return best.select("nome", "nome_servizio", *[F.col(f"b.{c}").alias(c) for c in [*STATE_SCHEMA.names[2:], "d"]])


def current_container_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state table as of the last micro-batch."""
    return _newest_rows(spark, folder).select(*STATE_SCHEMA.names)


# ---------------------------------------------------------------------------------------------
# Live containers per service and per node


def transitions(events: DataFrame, known: DataFrame | None) -> DataFrame:
    """Containers whose deciding event in `events` is newer than the one in `known`, if that has any, with
    presence and host before and after. Both have (nome, nome_servizio, d), `known` perhaps several per key."""
    both = events.select("nome", "nome_servizio", "d", F.lit(None).cast(events.schema["d"].dataType).alias("old"))
    if known is not None:
        both = both.unionByName(known.select("nome", "nome_servizio", F.col("d").alias("old")), allowMissingColumns=True)
    newer = both.groupBy("nome", "nome_servizio").agg(F.max("d").alias("d"), F.max("old").alias("old"))
    there = lambda d: F.col(f"{d}.op") != "remove"
    return newer.where("d IS NOT NULL AND (old IS NULL OR d > old)").withColumns(
        {
            "first": F.col("old").isNull(),
            "old_present": there("old"),
            "old_host": F.when(there("old"), F.col("old.hostname_nodo")),
            "new_present": there("d"),
            "new_host": F.when(there("d"), F.col("d.hostname_nodo")),
        }
    )


def host_counts(containers: DataFrame, tr: DataFrame | None = None) -> DataFrame:
    """(hostname_nodo, nome_servizio, keys, live): present containers per host and service.

    Containers with a row in `tr` are where that puts them, all others where `containers` has them. One with rows
    on several hosts is among the `keys` of each, but `live` on one of them only, so that services count it once.
    All rows of a container meet once, in order, which serves joining, dropping repeats and both counts.
    """
    rows = containers.select("nome", "nome_servizio", "hostname_nodo", F.lit(False).alias("event"), F.lit(True).alias("present"))
    if tr is not None:
        moved = tr.select("nome", "nome_servizio", F.col("new_host").alias("hostname_nodo"), F.lit(True).alias("event"), F.col("new_present").alias("present"))
        rows = rows.unionByName(moved)
    order = Window.partitionBy("nome", "nome_servizio").orderBy(F.desc("event"), "hostname_nodo")
    placed = rows.select(
        "hostname_nodo", "nome_servizio", "event", "present",
        (F.row_number().over(order) == 1).alias("first"),
        F.lag("hostname_nodo").over(order).alias("host_before"),
        F.first("event").over(order).alias("decided"),
    ).where("present AND event = decided")
    other_host = F.col("first") | ~F.col("hostname_nodo").eqNullSafe(F.col("host_before"))
    return placed.where(other_host).groupBy("hostname_nodo", "nome_servizio").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if("first").alias("live")
    )


def _changed_counts(counts: DataFrame, tr: DataFrame, containers: DataFrame) -> DataFrame:
    """The counts after one more micro-batch of transitions."""
    known = tr.where(~F.col("first") & F.col("old_present"))
    unseen = containers.join(tr.where("first").select("nome", "nome_servizio"), ["nome", "nome_servizio"], "left_semi")
    at = lambda rows, host, n: rows.select(F.col(host).alias("hostname_nodo"), "nome_servizio", F.lit(n).alias("keys"), F.lit(n).alias("live"))
    left = host_counts(unseen).withColumns({"keys": -F.col("keys"), "live": -F.col("live")})
    changes = union_all([counts, left, at(known, "old_host", -1), at(tr.where("new_present"), "new_host", 1)])
    return changes.groupBy("hostname_nodo", "nome_servizio").agg(F.sum("keys").alias("keys"), F.sum("live").alias("live")).where("keys > 0")


def run_live_counts(
    feed: DataFrame, containers: DataFrame, paths: StreamPaths, fold_every: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Keep live containers per service and per (node, service) up to date as events arrive.

    One table of counts serves both, versioned by batch id: batch N reads the newest version before N,
    adds its changes and writes version N, so replaying a batch after a failure rewrites the same
    version from the same input.
    """
    spark = feed.sparkSession
    out, keys = paths.output, f"{paths.output}/keys"

    def fold(batch: DataFrame, batch_id: int) -> None:
        prev = _latest_version(spark, out, batch_id)
        # Transitions are written as the update set of their keys, and read back by all branches below.
        known = None if prev is None else _update_rows(spark, keys, batch_id)
        _add_updates(transitions(deciding_events(batch), known).transform(_state_rows, "first", "old_present", "old_host", "new_present", "new_host"), keys, batch_id, fold_every)
        tr = spark.read.parquet(f"{keys}/updates/batch={batch_id}")
        counts = host_counts(containers, tr) if prev is None else _changed_counts(spark.read.parquet(prev.path), tr, containers)
        version = f"{out}/v={batch_id}"
        counts.write.mode("overwrite").parquet(version)
        _publish_version(spark, out, batch_id, version)

    run_until_caught_up(_available_now(feed.writeStream.foreachBatch(fold), paths).start())
    latest = _latest_version(spark, out)
    counts = host_counts(containers) if latest is None else spark.read.parquet(latest.path)
    per_service = counts.groupBy("nome_servizio").agg(F.sum("live").alias("live"))
    return per_service, counts.where("hostname_nodo IS NOT NULL").select("hostname_nodo", "nome_servizio", "keys")


def replica_drift(servizi: DataFrame, per_service: DataFrame) -> DataFrame:
    live = per_service.select(F.col("nome_servizio").alias("nome"), "live")
    return servizi.select("nome", F.col("num_repliche").cast("int").alias("stored")).join(live, "nome", "left").select(
        "nome",
        "stored",
        F.coalesce("live", F.lit(0)).cast("long").alias("live"),
        (F.coalesce("live", F.lit(0)) - F.col("stored")).cast("long").alias("drift"),
    )


def node_load(per_node: DataFrame) -> DataFrame:
    return per_node.groupBy("hostname_nodo").agg(
        F.sum("keys").cast("long").alias("containers"), F.count(F.lit(1)).alias("services")
    )


_EVENTS = """(SELECT DISTINCT change_id, lower(trim(op)) AS op, nome, nome_servizio, stato, hostname_nodo, seq,
        changed_at, received_at FROM container_changes)"""

STREAM_CHANGE_DEDUP_SQL = f"SELECT * FROM {_EVENTS} e"

STREAM_LATE_CHANGES_SQL = f"""
SELECT change_id, nome, nome_servizio, op, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay_seconds
FROM {_EVENTS} e WHERE received_at > changed_at + INTERVAL 1 HOUR
"""

STREAM_CHANGES_HOURLY_SQL = f"""
SELECT nome_servizio, date_trunc('hour', changed_at) AS window_start,
       COUNT(*) FILTER (WHERE op = 'add') AS adds, COUNT(*) FILTER (WHERE op = 'update') AS updates,
       COUNT(*) FILTER (WHERE op = 'remove') AS removes
FROM {_EVENTS} e WHERE received_at <= changed_at + INTERVAL 1 HOUR AND op IN ('add', 'update', 'remove')
GROUP BY 1, 2
"""

_DECIDING = f"""(SELECT nome, nome_servizio,
        arg_max((op, stato, hostname_nodo, seq, changed_at), (seq, changed_at, change_id)) AS d
 FROM {_EVENTS} e WHERE op IN ('add', 'update', 'remove') GROUP BY 1, 2)"""

STREAM_CONTAINER_STATE_SQL = f"""
SELECT nome, nome_servizio, CASE WHEN d[1] <> 'remove' THEN d[2] END AS stato,
       CASE WHEN d[1] <> 'remove' THEN d[3] END AS hostname_nodo, d[4] AS seq, d[5] AS changed_at,
       d[1] = 'remove' AS removed
FROM {_DECIDING} x
"""

_PRESENT = f"""(SELECT DISTINCT c.nome, c.nome_servizio, c.hostname_nodo FROM containers c
                WHERE NOT EXISTS (SELECT 1 FROM {_DECIDING} x WHERE x.nome = c.nome AND x.nome_servizio = c.nome_servizio)
                UNION ALL
                SELECT nome, nome_servizio, d[3] FROM {_DECIDING} x WHERE d[1] <> 'remove')"""

STREAM_REPLICA_DRIFT_SQL = f"""
SELECT s.nome, CAST(s.num_repliche AS INTEGER) AS stored, COALESCE(p.live, 0) AS live,
       COALESCE(p.live, 0) - s.num_repliche AS drift
FROM servizi s LEFT JOIN (SELECT nome_servizio, COUNT(DISTINCT nome) AS live FROM {_PRESENT} q GROUP BY 1) p
  ON p.nome_servizio = s.nome
"""

STREAM_NODE_LOAD_SQL = f"""
SELECT hostname_nodo, COUNT(DISTINCT (nome, nome_servizio)) AS containers, COUNT(DISTINCT nome_servizio) AS services
FROM {_PRESENT} q WHERE hostname_nodo IS NOT NULL GROUP BY 1
"""
