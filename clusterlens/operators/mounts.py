"""Mount views: every mount with its volume's size, and per-container mount counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import union_all
from clusterlens.schema import CONTAINER_KEY, VOLUME_KINDS

MOUNT_COLUMNS = [
    "path_montaggio",
    "permessi",
    "container_nome",
    "container_nome_servizio",
    "nome_volume",
    "tipo_volume",
]


def volumes_by_kind(cat: Catalog, columns: tuple[str, ...] = ("dimensione",)) -> DataFrame:
    """The three volume tables as one, tagged with the kind word mounts use to name them."""
    parts = [
        cat[table].select(F.lit(kind).alias("tipo_volume"), F.col("nome"), *[F.col(c) for c in columns])
        for kind, table in VOLUME_KINDS.items()
    ]
    return union_all(parts)


def mounts_with_size(cat: Catalog) -> DataFrame:
    """Each mount joined to the volume of its own kind, carrying that volume's size.

    One equi-join on (kind, name) against the tagged union of the volume tables, so the mount
    table is scanned and shuffled once rather than once per kind. A name present in two kinds
    takes the size of the mount's kind; unknown kinds and missing volumes drop out.
    """
    mounts = cat["montaggi"].where(F.col("tipo_volume").isin(*VOLUME_KINDS)).select(*MOUNT_COLUMNS)
    volumes = volumes_by_kind(cat).withColumnRenamed("nome", "nome_volume")
    return mounts.join(volumes, ["tipo_volume", "nome_volume"], "inner").select(*MOUNT_COLUMNS, "dimensione")


def read_only_mount_counts(cat: Catalog) -> DataFrame:
    """Read-only (exactly r--) mounts per container having any."""
    return (
        mounts_with_size(cat)
        .where(F.col("permessi") == "r--")
        .groupBy(*CONTAINER_KEY)
        .agg(F.count(F.lit(1)).alias("num_volumi_lettura"))
    )


def mount_counts(cat: Catalog) -> DataFrame:
    """Mounts per container having any, whatever the permissions."""
    return mounts_with_size(cat).groupBy(*CONTAINER_KEY).agg(F.count(F.lit(1)).alias("num_volumi"))
