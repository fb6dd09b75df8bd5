"""Stored counters against the rows they count.

`num_repliche` and `num_servizi` are deliberately redundant: reports read them instead of
counting. These jobs recount from the child tables and report the drift; the same result is
what a repair writes back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import key_array
from clusterlens.schema import SHORT_MAX


def actual_replicas(cat: Catalog) -> DataFrame:
    """Distinct container names per service, in any state.

    Distinct (service, name) pairs shuffle on both columns, so a service running a large share
    of all containers is spread over many tasks before the per-service count.
    """
    return (
        cat["containers"]
        .select("nome_servizio", "nome")
        .distinct()
        .groupBy(F.col("nome_servizio").alias("nome"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def reconcile_replicas(cat: Catalog, counts: DataFrame | None = None) -> DataFrame:
    """Per service: stored replica count, actual distinct containers, and their difference."""
    return (
        cat["servizi"]
        .select("nome", F.col("num_repliche").cast("int").alias("stored"))
        .join(actual_replicas(cat) if counts is None else counts, "nome", "left")
        .select(
            "nome",
            "stored",
            F.coalesce("actual", F.lit(0).cast("long")).alias("actual"),
        )
        .withColumn("drift", F.col("actual") - F.col("stored"))
    )


def actual_service_counts(cat: Catalog) -> DataFrame:
    return (
        cat["servizi_deployed"]
        .select(
            F.col("nome_deployment").alias("nome"), F.col("ambiente_deployment").alias("ambiente"), "nome_servizio"
        )
        .distinct()
        .groupBy("nome", "ambiente")
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def reconcile_service_counts(cat: Catalog, counts: DataFrame | None = None) -> DataFrame:
    """Per deployment: stored service count, actual distinct member services, and their difference."""
    return (
        cat["deployments"]
        .select("nome", "ambiente", F.col("num_servizi").cast("int").alias("stored"))
        .join(actual_service_counts(cat) if counts is None else counts, ["nome", "ambiente"], "left")
        .select("nome", "ambiente", "stored", F.coalesce("actual", F.lit(0).cast("long")).alias("actual"))
        .withColumn("drift", F.col("actual") - F.col("stored"))
    )


def _applicable(actual) -> F.Column:
    return (actual >= 1) & (actual <= SHORT_MAX)


def counter_repairs(cat: Catalog, replicas: DataFrame, members: DataFrame) -> DataFrame:
    """Every stored counter that differs from its actual count or is NULL, and whether it can be fixed.

    `replicas` and `members` are the actual counts, as for `repaired_tables`.

    A counter that would become 0 or exceed the SMALLINT range cannot hold the actual value, so
    the stored value is kept and the row says so.
    """
    services = reconcile_replicas(cat, replicas).where(F.col("stored").isNull() | (F.col("drift") != 0))
    deployments = reconcile_service_counts(cat, members).where(F.col("stored").isNull() | (F.col("drift") != 0))
    return services.select(
        F.lit("servizi").alias("table_name"),
        key_array("nome").alias("key_values"),
        F.col("stored").alias("old_value"),
        F.col("actual").alias("new_value"),
        _applicable(F.col("actual")).alias("applied"),
    ).unionByName(
        deployments.select(
            F.lit("deployments").alias("table_name"),
            key_array("nome", "ambiente").alias("key_values"),
            F.col("stored").alias("old_value"),
            F.col("actual").alias("new_value"),
            _applicable(F.col("actual")).alias("applied"),
        )
    )


def repaired_tables(cat: Catalog, replicas: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """servizi and deployments with every applicable counter rewritten; all else unchanged.

    The actual counts are joined back as aggregates (one row per service or deployment), so the
    tables keep their own rows, repeats and column order.
    """
    servizi = cat["servizi"].join(replicas, "nome", "left").withColumn("actual", F.coalesce("actual", F.lit(0).cast("long")))
    servizi = servizi.select(
        *[
            F.when(_applicable(F.col("actual")), F.col("actual").cast("short")).otherwise(F.col(c)).alias(c)
            if c == "num_repliche"
            else F.col(c)
            for c in cat["servizi"].columns
        ]
    )
    deployments = cat["deployments"].join(members, ["nome", "ambiente"], "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0).cast("long"))
    )
    deployments = deployments.select(
        *[
            F.when(_applicable(F.col("actual")), F.col("actual").cast("short")).otherwise(F.col(c)).alias(c)
            if c == "num_servizi"
            else F.col(c)
            for c in cat["deployments"].columns
        ]
    )
    return servizi, deployments


RECONCILE_REPLICAS_SQL = """
SELECT s.nome, CAST(s.num_repliche AS INTEGER) AS stored, COALESCE(a.actual, 0) AS actual,
       COALESCE(a.actual, 0) - s.num_repliche AS drift
FROM servizi s LEFT JOIN (SELECT nome_servizio, COUNT(DISTINCT nome) AS actual FROM containers GROUP BY 1) a
  ON a.nome_servizio = s.nome
"""

RECONCILE_SERVICE_COUNTS_SQL = """
SELECT d.nome, d.ambiente, CAST(d.num_servizi AS INTEGER) AS stored, COALESCE(a.actual, 0) AS actual,
       COALESCE(a.actual, 0) - d.num_servizi AS drift
FROM deployments d LEFT JOIN (SELECT nome_deployment, ambiente_deployment, COUNT(DISTINCT nome_servizio) AS actual
                              FROM servizi_deployed GROUP BY 1, 2) a
  ON a.nome_deployment = d.nome AND a.ambiente_deployment = d.ambiente
"""

REPAIR_STORED_COUNTERS_SQL = f"""
SELECT 'servizi' AS table_name, [nome] AS key_values, stored AS old_value, actual AS new_value,
       actual BETWEEN 1 AND {SHORT_MAX} AS applied
FROM ({RECONCILE_REPLICAS_SQL}) r WHERE stored IS NULL OR drift <> 0
UNION ALL
SELECT 'deployments', [nome, ambiente], stored, actual, actual BETWEEN 1 AND {SHORT_MAX}
FROM ({RECONCILE_SERVICE_COUNTS_SQL}) r WHERE stored IS NULL OR drift <> 0
"""
