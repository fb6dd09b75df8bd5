"""Session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects; sizes are per partition and hold at any data volume.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    `clusterlens.work.dir` wins; otherwise the cluster's checkpoint folder is used, since it is the
    one location every executor is guaranteed to reach.
    """
    explicit = spark.conf.get("clusterlens.work.dir", None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own scratch folder serves.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clusterlens-"))
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError("set spark.checkpoint.dir (or clusterlens.work.dir) to a shared folder")
    return ckpt.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable, from the session's own setting."""
    if not spark.sparkContext.getCheckpointDir():
        work_root(spark)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    return f"{work_root(spark)}/clusterlens/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries in this block delete what they shuffled as soon as they end.

    Otherwise these files stay until the driver happens to collect its garbage, so a job of many steps
    needs disk for the shuffles of all of them at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df, label: str):
    """Cut a DataFrame's lineage by writing it once as Parquet under the shared work folder.

    Unlike DataFrame.checkpoint(), which computes its input once to count it and again to
    save it, this computes the input once; later reads are plain columnar scans, and a lost
    executor never has to recompute anything upstream of the written table.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/clusterlens/tmp/{label}-{uuid.uuid4().hex[:12]}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
