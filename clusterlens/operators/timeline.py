"""The change feed as a time line: where containers were, and how many of a service ran at once.

Events apply per container in order of the time they happened, whatever order they arrived in. Of
several events at one instant only the last one in sequence counts, so that redelivered events and
overtaken ones change nothing. This reduction is a max over a struct and starts before the shuffle.

Running totals per service are taken within slices of time. The totals of earlier slices come from a
small table of sums, so a service that runs a large share of all containers is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import normalized_op

KEY = ["nome", "nome_servizio"]
SLICE_SECONDS = 3600


def ordered_events(feed: DataFrame) -> DataFrame:
    """(nome, nome_servizio, changed_at, present, stato, hostname_nodo): one row per container and instant."""
    last = F.max(F.struct("seq", "change_id", "op", "stato", "hostname_nodo")).alias("e")
    events = feed.withColumn("op", normalized_op()).where(F.col("op").isin("add", "update", "remove"))
    present = F.col("e.op") != "remove"
    return events.groupBy(*KEY, "changed_at").agg(last).select(
        *KEY,
        "changed_at",
        present.alias("present"),
        F.when(present, F.col("e.stato")).alias("stato"),
        F.when(present, F.col("e.hostname_nodo")).alias("hostname_nodo"),
    )


def container_history(cat: Catalog) -> DataFrame:
    """Every longest stretch in which a container kept its state and host, the last one open-ended."""
    order = Window.partitionBy(*KEY).orderBy("changed_at")
    now = F.struct("present", "stato", "hostname_nodo")
    before = F.lag(now).over(order)
    events = ordered_events(cat["container_changes"]).withColumn("_same", now.eqNullSafe(before))
    turns = events.where(~F.col("_same")).withColumn("valid_to", F.lead("changed_at").over(order))
    return turns.where("present").select(*KEY, F.col("changed_at").alias("valid_from"), "valid_to", "stato", "hostname_nodo")


def _starts_and_stops(cat: Catalog, events: DataFrame) -> DataFrame:
    """(nome_servizio, changed_at, change): one more or one less running; no time means before the first event."""
    running = F.coalesce(F.col("stato") == "running", F.lit(False)).cast("int")
    at_start = cat["containers"].where(F.col("stato") == "running").select(*KEY).distinct()
    steps = events.select(*KEY, "changed_at", running.alias("running")).unionByName(
        at_start.select(*KEY, F.lit(None).cast("timestamp").alias("changed_at"), F.lit(1).alias("running"))
    )
    order = Window.partitionBy(*KEY).orderBy(F.col("changed_at").asc_nulls_first())
    change = F.col("running") - F.lag("running", 1, 0).over(order)
    return steps.select("nome_servizio", "changed_at", change.alias("change")).where("change != 0")


def service_availability(cat: Catalog, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per service: running time of its containers, most and fewest at once, and the time without any."""
    events = ordered_events(cat["container_changes"])
    micros = lambda c: F.unix_micros(F.col(c))
    # One row, whatever the size of the feed.
    period = F.broadcast(events.agg(F.min(micros("changed_at")).alias("t0"), F.max(micros("changed_at")).alias("t1")).where("t1 > t0"))
    services = cat["servizi"].select(F.col("nome").alias("nome_servizio")).distinct()
    steps = _starts_and_stops(cat, events).unionByName(
        services.select("nome_servizio", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(0).alias("change"))
    )
    instants = steps.crossJoin(period).select("nome_servizio", "t0", "t1", F.coalesce(micros("changed_at"), "t0").alias("t"), "change")
    instants = instants.groupBy("nome_servizio", "t", "t0", "t1").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("slice", F.expr(f"(t - t0) div {int(slice_seconds) * 1_000_000}"))

    slices = instants.groupBy("nome_servizio", "slice").agg(F.sum("change").alias("total"), F.min("t").alias("first"))
    in_order = Window.partitionBy("nome_servizio").orderBy("slice")
    slices = slices.select(
        "nome_servizio",
        "slice",
        (F.sum("total").over(in_order) - F.col("total")).alias("before"),
        F.lead("first").over(in_order).alias("next_slice"),
    )
    within = Window.partitionBy("nome_servizio", "slice").orderBy("t")
    stretches = instants.join(slices, ["nome_servizio", "slice"]).select(
        "nome_servizio",
        (F.col("before") + F.sum("change").over(within)).alias("level"),
        (F.coalesce(F.lead("t").over(within), "next_slice", "t1") - F.col("t")).alias("length"),
    )
    whole_seconds = lambda total: F.expr(f"coalesce(sum({total}), 0) div 1000000")
    levels = stretches.where("length > 0").groupBy("nome_servizio").agg(
        whole_seconds("level * length").alias("running_seconds"),
        F.max("level").alias("peak_running"),
        F.min("level").alias("lowest_running"),
        whole_seconds("if(level = 0, length, 0)").alias("down_seconds"),
    )
    return cat["servizi"].select(F.col("nome").alias("nome_servizio")).join(levels, "nome_servizio").withColumnRenamed("nome_servizio", "nome")


def node_file_traffic(cat: Catalog, accesses: DataFrame) -> DataFrame:
    """File accesses per host and day, each on the host where its container was at that moment.

    Accesses and events are put in one order per container and day, where each access takes the event
    before it. The last event of earlier days comes from a table with one row per container and day, so a
    busy container is spread over its days. What remains is counted before the containers table is asked
    for the hosts of containers without an earlier event.
    """
    micros_a_day = 86_400_000_000
    day = lambda c: F.expr(f"cast(floor(unix_micros({c}) / {micros_a_day}) as int)")
    events = ordered_events(cat["container_changes"]).select(
        *KEY, F.col("changed_at").alias("t"), F.struct("hostname_nodo").alias("event"), F.lit(None).cast("string").alias("mode"), F.lit(0).alias("access")
    )
    asked = accesses.select(
        F.col("container_nome").alias("nome"), F.col("container_nome_servizio").alias("nome_servizio"), F.col("accessed_at").alias("t"),
        F.lit(None).cast("struct<hostname_nodo:string>").alias("event"), "mode", F.lit(1).alias("access"),
    )
    line = events.unionByName(asked).withColumn("day", day("t"))
    days = line.groupBy(*KEY, "day").agg(F.max(F.when(F.col("access") == 0, F.struct("t", "event"))).alias("last"))
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*KEY, "day", F.last("last", ignorenulls=True).over(earlier)["event"].alias("before"))
    within = Window.partitionBy(*KEY, "day").orderBy("t", "access").rowsBetween(Window.unboundedPreceding, 0)
    placed = line.join(days, [*KEY, "day"]).withColumn("event", F.coalesce(F.last("event", ignorenulls=True).over(within), "before"))
    counts = placed.where("access = 1").groupBy(*KEY, "day", "event").agg(
        F.count("*").alias("accesses"), F.count_if(F.col("mode") == "w").alias("writes")
    )
    hosts = cat["containers"].groupBy(*KEY).agg(F.min("hostname_nodo").alias("host"), F.max("hostname_nodo").alias("_last")).where("host = _last")
    host = F.when(F.col("event").isNull(), F.col("host")).otherwise(F.col("event.hostname_nodo"))
    return (
        counts.join(hosts.drop("_last"), KEY, "left")
        .groupBy(host.alias("hostname_nodo"), F.date_from_unix_date("day").alias("day"))
        .agg(F.sum("accesses").alias("accesses"), F.sum("writes").alias("writes"), F.countDistinct(*KEY).alias("containers"))
    )


CONTAINER_HISTORY_SQL = """
WITH e AS (
  SELECT nome, nome_servizio, changed_at, lower(trim(op)) AS op, stato, hostname_nodo,
         row_number() OVER (PARTITION BY nome, nome_servizio, changed_at ORDER BY seq DESC, change_id DESC) AS r
  FROM container_changes WHERE lower(trim(op)) IN ('add', 'update', 'remove')),
s AS (
  SELECT nome, nome_servizio, changed_at, CASE WHEN op <> 'remove' THEN [coalesce('=' || stato, ''), coalesce('=' || hostname_nodo, '')] END AS v,
         stato, hostname_nodo FROM e WHERE r = 1),
c AS (SELECT *, lag(v) OVER (PARTITION BY nome, nome_servizio ORDER BY changed_at) AS p FROM s),
t AS (SELECT *, lead(changed_at) OVER (PARTITION BY nome, nome_servizio ORDER BY changed_at) AS valid_to FROM c WHERE v IS DISTINCT FROM p)
SELECT nome, nome_servizio, changed_at AS valid_from, valid_to, stato, hostname_nodo FROM t WHERE v IS NOT NULL
"""

SERVICE_AVAILABILITY_SQL = f"""
WITH h AS ({CONTAINER_HISTORY_SQL}),
ev AS (SELECT * FROM container_changes WHERE lower(trim(op)) IN ('add', 'update', 'remove')),
p AS (SELECT epoch_us(min(changed_at)) AS t0, epoch_us(max(changed_at)) AS t1 FROM ev),
f AS (SELECT nome, nome_servizio, epoch_us(min(changed_at)) AS first FROM ev GROUP BY 1, 2),
runs AS (
  SELECT nome_servizio, epoch_us(valid_from) AS a, coalesce(epoch_us(valid_to), t1) AS b FROM h, p WHERE stato = 'running'
  UNION ALL
  SELECT c.nome_servizio, t0, coalesce(f.first, t1)
  FROM (SELECT DISTINCT nome, nome_servizio FROM containers WHERE stato = 'running') c
  LEFT JOIN f ON f.nome = c.nome AND f.nome_servizio = c.nome_servizio, p),
d AS (
  SELECT nome_servizio, t, sum(d) AS d FROM (
    SELECT nome_servizio, a AS t, 1 AS d FROM runs UNION ALL SELECT nome_servizio, b, -1 FROM runs
    UNION ALL SELECT nome, t0, 0 FROM servizi, p) GROUP BY 1, 2),
l AS (
  SELECT nome_servizio, sum(d) OVER (PARTITION BY nome_servizio ORDER BY t) AS n,
         coalesce(lead(t) OVER (PARTITION BY nome_servizio ORDER BY t), t1) - t AS len
  FROM d, p)
SELECT s.nome, CAST(sum(n * len) // 1000000 AS BIGINT) AS running_seconds, CAST(max(n) AS BIGINT) AS peak_running,
       CAST(min(n) AS BIGINT) AS lowest_running, CAST(sum(CASE WHEN n = 0 THEN len ELSE 0 END) // 1000000 AS BIGINT) AS down_seconds
FROM servizi s JOIN l ON l.nome_servizio = s.nome WHERE len > 0 GROUP BY s.nome
"""
