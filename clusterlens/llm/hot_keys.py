"""Joins in which no key is too heavy for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in SHARE of all rows; there are fewer than SHARE such keys.
SHARE = 1000
#: Rows of a frequent key are dealt over this many groups.
GROUPS = 64


def frequent_keys(counts: DataFrame, on: list[str]) -> DataFrame:
    """The keys in `counts` (keys and `n`) that hold more than their share of all rows."""
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("n") * SHARE > F.col("_total")).select(*on)


def even_join(rows: DataFrame, table: DataFrame, on: list[str], frequent: DataFrame) -> DataFrame:
    """Inner join on `on`, with the rows of frequent keys dealt over several tasks.

    The matches of these keys in `table` are repeated for each group; the list of frequent keys has a
    bounded length and is sent to all executors. The group follows from the row itself, so that a task
    that runs again deals its rows in the same way.
    """
    often = F.broadcast(frequent.select(*on, F.lit(True).alias("_often")))
    group = F.when(F.col("_often"), F.pmod(F.xxhash64(*rows.columns), F.lit(GROUPS)).cast("int")).otherwise(0)
    groups = F.when(F.col("_often"), F.sequence(F.lit(0), F.lit(GROUPS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(often, on, "left").withColumn("_group", group).drop("_often")
    spread = table.join(often, on, "left").withColumn("_group", F.explode(groups)).drop("_often")
    return dealt.join(spread, [*on, "_group"]).drop("_group")
