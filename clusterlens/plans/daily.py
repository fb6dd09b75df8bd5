"""The containers table day by day, each day's end readable for good.

A day is not kept as a copy of the whole table. What is written is its decisions: for every container
named in the events received that day, the one event that counts. The table as of a day is the start
with the greatest decision up to that day applied to each container, so a new day adds its own events
and leaves earlier ones alone. The start is kept in the same form, as decisions of no day.

Days are published by one line each, written after all their decisions. A run that stops halfway
leaves nothing readable, and a day that is published is not processed again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.catalog import Catalog
from clusterlens.operators.changes import CKEY, CONTAINER_COLUMNS, container_events
from clusterlens.plans.publish import decide_rows
from clusterlens.sources.snapshot import read_marks

DECISION = "struct<seq:bigint,changed_at:timestamp,change_id:bigint,op:string,stato:string,hostname_nodo:string>"
DECISIONS = f"run string, day date, nome string, nome_servizio string, decision {DECISION}, events bigint"
REPORT = ["day", "events", "added", "removed", "changed", "containers"]
MARKS = "day date, events bigint, added bigint, removed bigint, changed bigint, containers bigint, run string"


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"cast(floor(unix_micros({time}) / 86400000000) as int)"))


def _decision() -> Column:
    return F.struct("seq", "changed_at", "change_id", "op", "stato", "hostname_nodo").cast(DECISION)


def _write(decisions: DataFrame, root: str) -> str:
    """Write decisions under a name of their own, one folder per day in files of even size."""
    run = uuid.uuid4().hex
    decisions.hint("rebalance", "day").write.partitionBy("day").parquet(f"{root.rstrip('/')}/decisions/run={run}")
    return run


def _read(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    """The decisions of some runs; folders of other runs, unfinished ones among them, are skipped."""
    rows = spark.read.schema(DECISIONS).parquet(f"{root.rstrip('/')}/decisions")
    return rows.where(F.col("run").isin(runs)).drop("run")


def _publish(spark: SparkSession, root: str, days: list[tuple]) -> None:
    """Make days readable, all of one run at once."""
    spark.createDataFrame(days, MARKS).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_days")


def _start(cat: Catalog, root: str) -> None:
    """Keep the clean rows of the exported containers table as what held before the first day."""
    rows = decide_rows(cat["containers"], "containers").where(F.col("reason").isNull())
    never = {"seq": F.lit(None), "changed_at": F.lit(None), "change_id": F.lit(None), "op": F.lit("add")}
    first = rows.withColumns(never).select(
        F.lit(None).cast("date").alias("day"), *CKEY, _decision().alias("decision"), F.lit(0).cast("long").alias("events")
    )
    run = _write(first, root)
    _publish(cat.spark, root, [(None, 0, 0, 0, 0, _read(cat.spark, root, [run]).count(), run)])


def _decisions(spark: SparkSession, root: str, marks: DataFrame, until: dt.date | None) -> DataFrame:
    """All decisions published up to a day; only folders of these days are read."""
    due = F.col("day").isNull() if until is None else F.col("day").isNull() | (F.col("day") <= F.lit(until))
    return _read(spark, root, sorted(r.run for r in marks.where(due).select("run").distinct().collect())).where(due)


def containers_as_of(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The containers table at the end of a day, by default at the start of the first one."""
    marks = read_marks(spark, f"{root.rstrip('/')}/_days", MARKS)
    if marks is None:
        raise ValueError(f"no day was published under {root}")
    latest = _decisions(spark, root, marks, day).groupBy(*CKEY).agg(F.max("decision").alias("d")).where("d.op != 'remove'")
    return latest.select("nome", "nome_servizio", "d.stato", "d.hostname_nodo").select(*CONTAINER_COLUMNS)


def _day_counts(decisions: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per day its events and the containers that are new, gone or different after it."""
    touched = earlier.join(decisions.select(*CKEY).distinct(), CKEY, "left_semi")
    before = touched.groupBy(*CKEY).agg(F.max("decision").alias("decision")).withColumns(
        {"day": F.lit(None).cast("date"), "events": F.lit(0).cast("long")}
    )
    # One row per container and day, however many events a day has.
    order = Window.partitionBy(*CKEY).orderBy(F.col("day").asc_nulls_first())
    line = decisions.unionByName(before).withColumn("now", F.max("decision").over(order)).withColumn("old", F.lag("now").over(order))
    present = lambda state: F.coalesce(F.col(f"{state}.op") != "remove", F.lit(False))
    same = F.col("now.stato").eqNullSafe(F.col("old.stato")) & F.col("now.hostname_nodo").eqNullSafe(F.col("old.hostname_nodo"))
    return line.where("day is not null").groupBy("day").agg(
        F.sum("events").alias("events"),
        F.count_if(present("now") & ~present("old")).alias("added"),
        F.count_if(~present("now") & present("old")).alias("removed"),
        F.count_if(present("now") & present("old") & ~same).alias("changed"),
    )


def add_days(cat: Catalog, root: str, until: dt.date | None = None) -> DataFrame:
    """Process the days after the last published one, and return the report of all days.

    The first call keeps the catalog's containers as the start. Later ones need new events alone. Days
    still under way are left for later by naming the last day that is over in `until`.
    """
    spark, folder = cat.spark, f"{root.rstrip('/')}/_days"
    if read_marks(spark, folder, MARKS) is None:
        _start(cat, root)
    marks = read_marks(spark, folder, MARKS)
    last = marks.agg(F.max("day")).first()[0]
    feed = cat["container_changes"]
    if last is not None:
        after = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        feed = feed.where(F.col("received_at") >= F.lit(after))
    if until is not None:
        end = dt.datetime.combine(until + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        feed = feed.where(F.col("received_at") < F.lit(end))
    events = container_events(Catalog(spark, {"container_changes": feed})).withColumn("day", utc_day("received_at"))
    run = _write(events.groupBy("day", *CKEY).agg(F.max(_decision()).alias("decision"), F.count("*").alias("events")), root)
    new = _read(spark, root, [run])
    days, containers = [], marks.orderBy(F.col("day").desc_nulls_last()).first()["containers"]
    for row in _day_counts(new, _decisions(spark, root, marks, last)).orderBy("day").collect():
        containers += row.added - row.removed
        days.append((*row, containers, run))
    if days:
        _publish(spark, root, days)
    return read_marks(spark, folder, MARKS).where("day is not null").select(*REPORT)
