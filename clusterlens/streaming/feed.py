"""The container change feed as a stream, and its shared normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens.functions.columns import normalized_op
from clusterlens.schema import TABLES

FEED_SCHEMA = TABLES["container_changes"].struct
VALID_OPS = ("add", "update", "remove")
ON_TIME = "1 hour"  # events received later than this after they happened are late
REMEMBER = "3 days"  # the longest an event may be late; redeliveries are remembered this long


def feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed files landing in `folder`, oldest first, under the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_file_stream(spark: SparkSession, root: str, table: str = "container_changes") -> DataFrame:
    """Stream one exported table file, `<root>/<table>.parquet`, as a finite feed."""
    return spark.readStream.schema(FEED_SCHEMA).option("basePath", root).parquet(f"{root.rstrip('/')}/{table}.parquet*")


def normalized(events: DataFrame) -> DataFrame:
    return events.withColumn("op", normalized_op())


def is_late(events_col_changed: str = "changed_at", events_col_received: str = "received_at"):
    return F.col(events_col_received) > F.col(events_col_changed) + F.expr(f"INTERVAL {ON_TIME}")


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
