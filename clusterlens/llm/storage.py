"""Intermediate tables of jobs that shuffle a multiple of their input."""

from __future__ import annotations

import gc
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from clusterlens.session import new_output_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write a table as `materialize` does, then let go of the shuffle files behind it.

    Spark deletes these once the driver's JVM has collected the plan that made them. A driver that
    only plans rarely collects by itself, so that steps in a row would fill the executors' disks.
    """
    spark, schema, folder = df.sparkSession, df.schema, new_output_dir(df.sparkSession, label)
    df.write.parquet(folder)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    out = spark.read.schema(schema).parquet(folder)
    _FOLDERS[out] = folder
    return out


def discard(table: DataFrame) -> None:
    """Delete a table that `settle` wrote, once all that reads it has been written itself."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
