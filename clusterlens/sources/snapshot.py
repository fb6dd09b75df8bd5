"""Snapshots: a complete set of tables written to a new folder, then published in one step.

Parquet folders offer no multi-table transaction, and overwriting a folder that is being read
fails, so a snapshot never replaces anything in place. Each one is written to its own folder
under `<root>/snapshots/`; only after every table has been committed is one line appended to
`<root>/_published`. Readers take the newest published snapshot, so a job stopped halfway
leaves the previous snapshot in force and never exposes a partial one. Earlier snapshots stay
readable until someone chooses to remove them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.catalog import Catalog
from clusterlens.schema import TABLES
from clusterlens.session import shuffles_removed


@dataclass(frozen=True)
class Layout:
    """How one table is laid out on disk for the filters that read it."""

    partition_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = field(default=())


# Layout for the reports' filters: every file holds one seniority or outcome and servizi is sorted
# on its replica count, so that file statistics skip what a filter excludes.
REPORT_LAYOUT = {
    "developers": Layout(partition_by=("anzianita",)),
    "deployments": Layout(partition_by=("esito",)),
    "servizi": Layout(sort_within=("num_repliche",)),
}

# Stands before each value in a folder's name.
MARK = "_"

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def new_snapshot_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, layout: Layout | None = None) -> None:
    """Write a table in its layout. Folders are named after the partition columns' values behind a mark,
    since the name of an empty text could not be told from NULL otherwise. The files hold the values too,
    for readers that know nothing of the layout."""
    folders = {f"by_{c}": F.concat(F.lit(MARK), c) for c in (layout.partition_by if layout else ())}
    writer_df = df.withColumns(folders) if folders else df
    if layout and layout.sort_within:
        writer_df = writer_df.sortWithinPartitions(*layout.sort_within)
    # Snapshots are kept, so smaller files are worth a slower codec.
    writer = writer_df.write.mode("errorifexists").option("compression", "zstd")
    if folders:
        writer = writer.partitionBy(*folders)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)


def new_snapshot(root: str) -> tuple[str, str]:
    """The id and folder of a snapshot to be written under `root`."""
    sid = new_snapshot_id()
    return sid, f"{root.rstrip('/')}/snapshots/{sid}"


def mark_published(spark: SparkSession, root: str, sid: str, folder: str, names: Iterable[str]) -> None:
    """Let readers find a snapshot whose tables have all been written."""
    marker = spark.createDataFrame([(sid, folder, sorted(names), dt.datetime.now(dt.timezone.utc))], PUBLISHED_SCHEMA)
    marker.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_published")


def write_snapshot(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    layouts: Mapping[str, Layout] | None = None,
) -> str:
    """Write every table into a fresh snapshot folder, then publish it; returns the folder."""
    sid, folder = new_snapshot(root)
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}", (layouts or {}).get(name))
    mark_published(spark, root, sid, folder, tables)
    return folder


def read_marks(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The marker lines under `path`, or None where none were written yet; other errors are raised."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published snapshot under `root`, or None if none was published."""
    marks = read_marks(spark, f"{root.rstrip('/')}/_published", PUBLISHED_SCHEMA)
    if marks is None:
        return None
    latest = marks.orderBy(F.col("snapshot_id").desc()).select("path").limit(1).collect()
    return latest[0]["path"] if latest else None


def read_snapshot_table(spark: SparkSession, folder: str, name: str, layout: Layout | None = None) -> DataFrame:
    """A table of a snapshot, under its declared schema when it is an inventory table.

    Columns that name folders are read from these names, so that a filter on them skips whole folders.
    """
    path = f"{folder.rstrip('/')}/{name}"
    if name not in TABLES:
        return spark.read.parquet(path)
    spec, folders = TABLES[name], layout.partition_by if layout else ()
    stored = [T.StructField(f"by_{f.name}", T.StringType()) if f.name in folders else f for f in spec.struct]
    value = lambda c: F.expr(f"substring(by_{c}, {len(MARK) + 1})").alias(c) if c in folders else F.col(c)
    return spark.read.schema(T.StructType(stored)).parquet(path).select(*map(value, spec.column_names))


def read_snapshot(
    spark: SparkSession, folder: str, names: list[str], layouts: Mapping[str, Layout] | None = None
) -> Catalog:
    return Catalog(spark, {n: read_snapshot_table(spark, folder, n, (layouts or {}).get(n)) for n in names})


def save_inventory_snapshot(spark: SparkSession, cat: Catalog, root: str, tables: list[str]) -> tuple[str, DataFrame]:
    """Write the tables unchanged as a new snapshot laid out for the reports, then publish it.

    Returns the snapshot folder and (table_name, row_count) counted from what was written.
    """
    folder = write_snapshot(spark, root, {t: cat[t] for t in tables}, REPORT_LAYOUT)
    written = read_snapshot(spark, folder, tables, REPORT_LAYOUT)
    counts = [
        written[t].groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("row_count"))
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return folder, out


SAVE_INVENTORY_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in TABLES if t != "container_changes"
)
