"""Resolving container file accesses to volumes and physical paths.

A container sees each mounted volume at its mount point. An access (container, path, mode)
goes to the mount whose point is the longest whole-segment prefix of the path (`/data` covers
`/data/x` but not `/database`), lands at the volume's physical path followed by the rest of
the accessed path, and is allowed when the mount's permission string grants the mode (r, w or
x in its first, second or third place). An access no mount covers resolves to nothing and is
not allowed.

Instead of comparing every access with every mount of its container, each access path is
expanded into its own prefixes (one row per directory level) and equi-joined with the mount
points on (container, prefix); the longest match per access is a max over a struct, which
aggregates partially, so neither a busy container nor a deep tree multiplies the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.operators.mounts import volumes_by_kind
from clusterlens.schema import CONTAINER_KEY, PERMISSION_PATTERN, VOLUME_KINDS

ACCESS_COLUMNS = ["access_id", "container_nome", "container_nome_servizio", "path", "mode"]


def normalized_dir(col: str) -> Column:
    """A path without trailing slashes; the root stays '/'."""
    stripped = F.regexp_replace(F.col(col), "/+$", "")
    return F.when(stripped == "", F.lit("/")).otherwise(stripped)


def _prefixes(path: Column) -> Column:
    """Every whole-segment prefix of an absolute path, the root and the path itself included."""
    parts = F.split(path, "/")
    deeper = F.transform(F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(2))), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("/")), F.filter(deeper, lambda p: p != "")))


def mount_points(cat: Catalog) -> DataFrame:
    mounts = cat["montaggi"].where(F.col("tipo_volume").isin(*VOLUME_KINDS))
    volumes = volumes_by_kind(cat, ("path_fisico",)).withColumnRenamed("nome", "nome_volume")
    return mounts.join(volumes, ["tipo_volume", "nome_volume"]).select(
        *CONTAINER_KEY, "tipo_volume", "nome_volume", "path_montaggio", "permessi", "path_fisico",
        normalized_dir("path_montaggio").alias("_point"),
    )


def _serving_mounts(cat: Catalog, acc: DataFrame) -> DataFrame:
    """(access_id, m): the mount with the longest point above each access's `_path`, where there is one."""
    expanded = acc.select("access_id", *CONTAINER_KEY, "_path", F.explode(_prefixes(F.col("_path"))).alias("_point"))
    matched = expanded.join(mount_points(cat), [*CONTAINER_KEY, "_point"])
    return matched.groupBy("access_id").agg(
        F.max(
            F.struct(
                F.length("_point").alias("depth"),
                "tipo_volume",
                "nome_volume",
                "path_montaggio",
                "permessi",
                "path_fisico",
                "_point",
            )
        ).alias("m")
    )


def resolve_paths(cat: Catalog, accesses: DataFrame) -> DataFrame:
    """Per access: the mount it resolves to, the physical path, and whether the mode is allowed.

    `accesses` has access_id, container_nome, container_nome_servizio, path and mode.
    """
    acc = accesses.select(*ACCESS_COLUMNS).withColumn("_path", normalized_dir("path"))
    joined = acc.join(_serving_mounts(cat, acc), "access_id", "left")
    point = F.col("m._point")
    rest = F.when(point == "/", F.col("_path")).otherwise(F.expr("substring(_path, length(m._point) + 1)"))
    physical = F.concat(F.regexp_replace(F.col("m.path_fisico"), "/+$", ""), rest)
    position = F.when(F.col("mode") == "r", 1).when(F.col("mode") == "w", 2).when(F.col("mode") == "x", 3)
    granted = F.substring(F.col("m.permessi"), 1, 3).substr(position, F.lit(1)) == F.col("mode")
    return joined.select(
        *ACCESS_COLUMNS,
        F.col("m.tipo_volume").alias("tipo_volume"),
        F.col("m.nome_volume").alias("nome_volume"),
        F.col("m.path_montaggio").alias("path_montaggio"),
        F.when(point.isNotNull(), physical).alias("physical_path"),
        F.coalesce(point.isNotNull() & granted, F.lit(False)).alias("allowed"),
    )


def excess_permissions(cat: Catalog, accesses: DataFrame) -> DataFrame:
    """Mounts that grant a mode none of their accesses asked for, with the permissions that would do.

    Accesses go to the mounts that `resolve_paths` finds for them, and count whether allowed or not. A
    mount keeps the modes it both grants and was asked for, so refused accesses never add one.
    """
    mount = [*CONTAINER_KEY, "tipo_volume", "nome_volume", "_point", "permessi"]
    acc = accesses.select(*ACCESS_COLUMNS).withColumn("_path", normalized_dir("path"))
    served = acc.join(_serving_mounts(cat, acc), "access_id").select(*CONTAINER_KEY, *[f"m.{c}" for c in mount[2:]], "mode")
    asked = served.groupBy(*mount).agg(
        F.count(F.lit(1)).alias("accesses"), *[F.bool_or(F.col("mode") == mode).alias(f"_{mode}") for mode in "rwx"]
    )
    mounts = mount_points(cat).where(F.col("permessi").rlike(PERMISSION_PATTERN)).select(*mount).distinct()
    kept = [F.when(F.col(f"_{mode}"), F.substring("permessi", at, 1)).otherwise("-") for at, mode in enumerate("rwx", 1)]
    return (
        mounts.join(asked, mount, "left")
        .withColumn("needed", F.concat(*kept))
        .where("needed != permessi")
        .select(
            *mount[:4], F.col("_point").alias("path_montaggio"), "permessi", F.coalesce("accesses", F.lit(0)).alias("accesses"), "needed"
        )
    )


def volume_last_use(cat: Catalog, accesses: DataFrame) -> DataFrame:
    """Every volume with the number of accesses that used it, the last of them, and the last write.

    An access is served by all mounts at its container's deepest mount point above the path, and uses
    those of their volumes whose mount grants the mode. Mounts of missing volumes still hide outer ones.
    """
    point = [*CONTAINER_KEY, "_point"]
    mounts = cat["montaggi"].withColumn("_point", normalized_dir("path_montaggio"))
    grants = mounts.groupBy(*point, "tipo_volume", "nome_volume").agg(F.array_join(F.collect_set("permessi"), "").alias("grants"))
    acc = accesses.select("access_id", *CONTAINER_KEY, "mode", "accessed_at", F.explode(_prefixes(normalized_dir("path"))).alias("_point"))
    covered = acc.join(mounts.select(*point).distinct(), point)
    deepest = covered.groupBy("access_id", *CONTAINER_KEY, "mode", "accessed_at").agg(F.max(F.struct(F.length("_point"), "_point"))["_point"].alias("_point"))
    used = deepest.where(F.col("mode").isin("r", "w", "x")).join(grants, point).where(F.contains("grants", "mode"))
    use = used.groupBy("tipo_volume", F.col("nome_volume").alias("nome")).agg(
        F.count("*").alias("accesses"), F.max("accessed_at").alias("last_used"), F.max(F.when(F.col("mode") == "w", F.col("accessed_at"))).alias("last_written")
    )
    return volumes_by_kind(cat).join(use, ["tipo_volume", "nome"], "left").select(
        "tipo_volume", "nome", "dimensione", F.coalesce("accesses", F.lit(0)).alias("accesses"), "last_used", "last_written"
    )


def mount_path_conflicts(cat: Catalog) -> DataFrame:
    """Mount points of one container that make path resolution ambiguous or surprising.

    'repeat': one normalised mount point carries two or more different volumes, so which one an
    access reaches is arbitrary. 'nested': a mount point lies strictly inside another mount of
    the same container, so the inner mount shadows part of the outer volume. One row per
    container, point, problem and other point (the outer point for 'nested', the point itself
    for 'repeat'), with the number of distinct volumes at the point.

    Nesting is found by exploding each point into its own proper prefixes and equi-joining them
    with the container's points, so the work grows with path depth, never with the square of a
    container's mounts.
    """
    points = mount_points(cat).select(*CONTAINER_KEY, "_point", "tipo_volume", "nome_volume").distinct()
    per_point = points.groupBy(*CONTAINER_KEY, "_point").agg(F.count(F.lit(1)).alias("volumes"))
    repeats = per_point.where(F.col("volumes") > 1).select(
        *CONTAINER_KEY,
        F.col("_point").alias("mount_point"),
        F.lit("repeat").alias("problem"),
        F.col("_point").alias("other_point"),
        "volumes",
    )
    prefixes = per_point.select(
        *CONTAINER_KEY, "_point", "volumes", F.explode(_prefixes(F.col("_point"))).alias("other_point")
    ).where(F.col("other_point") != F.col("_point"))
    outer = per_point.select(*CONTAINER_KEY, F.col("_point").alias("other_point"))
    nested = prefixes.join(outer, [*CONTAINER_KEY, "other_point"]).select(
        *CONTAINER_KEY,
        F.col("_point").alias("mount_point"),
        F.lit("nested").alias("problem"),
        "other_point",
        "volumes",
    )
    return repeats.unionByName(nested)


MOUNT_PATH_CONFLICTS_SQL = """
WITH v AS (SELECT 'locale' AS tipo_volume, nome FROM volumi_locali UNION ALL SELECT 'globale', nome FROM volumi_globali
           UNION ALL SELECT 'distribuito', nome FROM volumi_distribuiti),
     m AS (SELECT DISTINCT m.container_nome, m.container_nome_servizio,
                  CASE WHEN regexp_replace(m.path_montaggio, '/+$', '') = '' THEN '/'
                       ELSE regexp_replace(m.path_montaggio, '/+$', '') END AS point,
                  m.tipo_volume, m.nome_volume
           FROM montaggi m JOIN v ON v.tipo_volume = m.tipo_volume AND v.nome = m.nome_volume),
     p AS (SELECT container_nome, container_nome_servizio, point, COUNT(*) AS volumes FROM m GROUP BY 1, 2, 3)
SELECT container_nome, container_nome_servizio, point AS mount_point, 'repeat' AS problem, point AS other_point, volumes
FROM p WHERE volumes > 1
UNION ALL
SELECT a.container_nome, a.container_nome_servizio, a.point, 'nested', b.point, a.volumes
FROM p a JOIN p b ON a.container_nome = b.container_nome AND a.container_nome_servizio = b.container_nome_servizio
 AND a.point <> b.point AND (b.point = '/' OR starts_with(a.point, b.point || '/'))
"""
