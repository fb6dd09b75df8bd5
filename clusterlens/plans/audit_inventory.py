"""All audits in one job: one combined violation table and one count per audit.

Every audit's rows are brought to the common shape (audit, table, key, detail) and written in a
single job, so the table appears, complete, only when every audit has finished: the writer
commits its files at the end of the job and the snapshot is published after that. No audit
outputs a password; the detail column holds the audit's own non-key columns as JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import key_array, union_all
from clusterlens.operators import audits, lineage, reconcile
from clusterlens.sources.snapshot import read_snapshot_table, write_snapshot


def _shape(df: DataFrame, table: Column, key: Column, detail: list[str]) -> DataFrame:
    return df.select(
        table.alias("table"), key.alias("key"), F.to_json(F.struct(*[F.col(c) for c in detail])).alias("detail")
    )


def _fk_table() -> Column:
    return F.substring_index(F.col("fk"), ".", 1)


AUDITS: dict[str, Callable[[Catalog], DataFrame]] = {
    "audit_primary_keys": lambda cat: _shape(
        audits.audit_primary_keys(cat), F.col("table_name"), F.col("key_values"), ["copies", "variants"]
    ),
    "audit_not_null": lambda cat: _shape(
        audits.audit_not_null(cat), F.col("table_name"), key_array("column_name"), ["null_rows"]
    ),
    "audit_checks": lambda cat: _shape(
        audits.audit_checks(cat), F.col("table_name"), F.col("key_values"), ["column_name", "bad_value"]
    ),
    "audit_types": lambda cat: _shape(
        audits.audit_types(cat), F.col("table_name"), key_array("column_name"), ["over_long", "max_length"]
    ),
    "audit_foreign_keys": lambda cat: _shape(
        audits.audit_foreign_keys(cat), _fk_table(), F.col("key_values"), ["fk", "child_rows"]
    ),
    "audit_local_mounts": lambda cat: _shape(
        audits.audit_local_mounts(cat),
        F.lit("montaggi"),
        key_array("container_nome", "container_nome_servizio", "nome_volume"),
        ["container_host", "volume_host"],
    ),
    "audit_distributed_mounts": lambda cat: _shape(
        audits.audit_distributed_mounts(cat),
        F.lit("montaggi"),
        key_array("container_nome", "container_nome_servizio", "nome_volume"),
        ["hostname_nodo"],
    ),
    "audit_version_cycles": lambda cat: _shape(
        lineage.audit_version_cycles(cat), F.lit("deployments"), key_array("nome", "ambiente"), ["cycle_length"]
    ),
    "audit_version_links": lambda cat: _shape(
        audits.audit_version_links(cat), F.lit("deployments"), key_array("nome", "ambiente"), ["problem", "n"]
    ),
    "audit_participation": lambda cat: _shape(
        audits.audit_participation(cat),
        F.when(F.col("kind") == "deployment", "deployments")
        .when(F.col("kind") == "service", "servizi")
        .otherwise("volumi_distribuiti"),
        F.col("key_values"),
        ["kind"],
    ),
    "audit_subtype_keys": lambda cat: _shape(
        audits.audit_subtype_keys(cat),
        F.when(F.col("family") == "volume", "volumes").otherwise("users"),
        key_array("name"),
        ["family", "kinds"],
    ),
    "audit_domains": lambda cat: _shape(
        audits.audit_domains(cat), F.col("table_name"), key_array("column_name", "bad_value"), ["row_count"]
    ),
    "reconcile_replicas": lambda cat: _shape(
        reconcile.reconcile_replicas(cat).where(F.col("drift").isNotNull() & (F.col("drift") != 0)),
        F.lit("servizi"),
        key_array("nome"),
        ["stored", "actual", "drift"],
    ),
    "reconcile_service_counts": lambda cat: _shape(
        reconcile.reconcile_service_counts(cat).where(F.col("drift").isNotNull() & (F.col("drift") != 0)),
        F.lit("deployments"),
        key_array("nome", "ambiente"),
        ["stored", "actual", "drift"],
    ),
}


def violations(cat: Catalog) -> DataFrame:
    """Every violation of every audit, as (audit, table, key, detail)."""
    return union_all([fn(cat).select(F.lit(name).alias("audit"), "*") for name, fn in AUDITS.items()])


def audit_inventory(spark: SparkSession, cat: Catalog, out_root: str) -> DataFrame:
    """Write the combined violation table as a published snapshot; return rows per audit, all fourteen."""
    folder = write_snapshot(spark, out_root, {"violations": violations(cat)})
    written = read_snapshot_table(spark, folder, "violations")
    names = spark.createDataFrame([(n,) for n in AUDITS], "audit string")
    counts = written.groupBy("audit").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "audit", "left").select("audit", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"))


def _count_sql(name: str, sql: str, where: str = "") -> str:
    return f"SELECT '{name}' AS audit, COUNT(*) AS row_count FROM ({sql}) q {where}"


def _audit_inventory_sql() -> str:
    from clusterlens.operators import audits as a
    from clusterlens.operators import lineage as ln
    from clusterlens.operators import reconcile as rc

    parts = [
        _count_sql(name, getattr(a, f"{name.upper()}_SQL"))
        for name in [
            "audit_primary_keys",
            "audit_not_null",
            "audit_checks",
            "audit_types",
            "audit_foreign_keys",
            "audit_local_mounts",
            "audit_distributed_mounts",
        ]
    ]
    parts.append(_count_sql("audit_version_cycles", ln.AUDIT_VERSION_CYCLES_SQL))
    parts += [
        _count_sql(name, getattr(a, f"{name.upper()}_SQL"))
        for name in ["audit_version_links", "audit_participation", "audit_subtype_keys", "audit_domains"]
    ]
    drift = "WHERE drift IS NOT NULL AND drift <> 0"
    parts.append(_count_sql("reconcile_replicas", rc.RECONCILE_REPLICAS_SQL, drift))
    parts.append(_count_sql("reconcile_service_counts", rc.RECONCILE_SERVICE_COUNTS_SQL, drift))
    return "\nUNION ALL\n".join(parts)


AUDIT_INVENTORY_SQL = _audit_inventory_sql()
