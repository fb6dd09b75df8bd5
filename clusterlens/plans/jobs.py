"""Runnable jobs: each takes a session and the folder holding the inventory tables.

These are the entry points a scheduler calls. They load only the tables a job reads, under the
declared schemas, and hand the lazy Catalog to the operator that does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators import (
    approx,
    audits,
    changes,
    generate,
    inventory,
    lineage,
    model,
    mounts,
    paths,
    placement,
    reconcile,
    reports,
    sharing,
    timeline,
)
from clusterlens.functions.columns import key_array, union_all
from clusterlens.schema import INVENTORY
from clusterlens.plans import audit_inventory as audit_plan
from clusterlens.plans import daily, publish
from clusterlens.session import materialize, new_output_dir, work_root
from clusterlens.sources import csv, parquet, snapshot
from clusterlens.sources.parquet import load_catalog
from clusterlens.sources.snapshot import read_snapshot, read_snapshot_table, write_snapshot
from clusterlens.streaming import jobs as streaming
from clusterlens.streaming.feed import table_file_stream

VOLUMES = ["volumi_locali", "volumi_globali", "volumi_distribuiti"]
MOUNT_TABLES = ["montaggi", *VOLUMES]


def mounts_with_size(spark: SparkSession, root: str) -> DataFrame:
    return mounts.mounts_with_size(load_catalog(spark, root, MOUNT_TABLES))


def read_only_mount_counts(spark: SparkSession, root: str) -> DataFrame:
    return mounts.read_only_mount_counts(load_catalog(spark, root, MOUNT_TABLES))


def mount_counts(spark: SparkSession, root: str) -> DataFrame:
    return mounts.mount_counts(load_catalog(spark, root, MOUNT_TABLES))


def developer_environment_spread(spark: SparkSession, root: str) -> DataFrame:
    return reports.developer_environment_spread(load_catalog(spark, root, ["servizi", "servizi_deployed"]))


def developer_deployment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reports.developer_deployment_outcomes(load_catalog(spark, root, ["deployments", "developers"]))


def container_storage(spark: SparkSession, root: str) -> DataFrame:
    return reports.container_storage(load_catalog(spark, root, MOUNT_TABLES))


def read_only_containers(spark: SparkSession, root: str) -> DataFrame:
    return reports.read_only_containers(load_catalog(spark, root, MOUNT_TABLES))


def critical_nodes(spark: SparkSession, root: str) -> DataFrame:
    return reports.critical_nodes(load_catalog(spark, root, ["containers", "nodi"]))


def service_placement(spark: SparkSession, root: str) -> DataFrame:
    return inventory.service_placement(load_catalog(spark, root, ["containers", "nodi"]))


def node_inventory(spark: SparkSession, root: str) -> DataFrame:
    tables = ["nodi", "containers", "volumi_locali", "allocazioni_distribuite", "montaggi"]
    return inventory.node_inventory(load_catalog(spark, root, tables))


def outcome_rates_by_environment(spark: SparkSession, root: str) -> DataFrame:
    return inventory.outcome_rates_by_environment(load_catalog(spark, root, ["deployments"]))


def developer_activity(spark: SparkSession, root: str) -> DataFrame:
    tables = ["developers", "servizi", "deployments", "servizi_deployed"]
    return inventory.developer_activity(load_catalog(spark, root, tables))


def service_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.service_state_counts(load_catalog(spark, root, ["containers"]))


def volume_usage(spark: SparkSession, root: str) -> DataFrame:
    return inventory.volume_usage(load_catalog(spark, root, MOUNT_TABLES))


def approx_services_per_node(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_services_per_node(load_catalog(spark, root, ["containers"]))


def volume_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.volume_size_quantiles(load_catalog(spark, root, VOLUMES))


def heavy_services(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_services(load_catalog(spark, root, ["containers"]))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_primary_keys(load_catalog(spark, root, INVENTORY))


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_not_null(load_catalog(spark, root, INVENTORY))


def audit_checks(spark: SparkSession, root: str) -> DataFrame:
    tables = ["servizi", "deployments", *VOLUMES]
    return audits.audit_checks(load_catalog(spark, root, tables))


def audit_types(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_types(load_catalog(spark, root, INVENTORY))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_foreign_keys(load_catalog(spark, root, INVENTORY))


def audit_local_mounts(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_local_mounts(load_catalog(spark, root, ["montaggi", "containers", "volumi_locali"]))


def audit_distributed_mounts(spark: SparkSession, root: str) -> DataFrame:
    tables = ["montaggi", "containers", "allocazioni_distribuite"]
    return audits.audit_distributed_mounts(load_catalog(spark, root, tables))


def audit_version_links(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_version_links(load_catalog(spark, root, ["deployments"]))


def audit_participation(spark: SparkSession, root: str) -> DataFrame:
    tables = ["deployments", "servizi_deployed", "servizi", "containers", "volumi_distribuiti", "allocazioni_distribuite"]
    return audits.audit_participation(load_catalog(spark, root, tables))


def audit_subtype_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_subtype_keys(load_catalog(spark, root, [*VOLUMES, "developers", "nodi"]))


def audit_domains(spark: SparkSession, root: str) -> DataFrame:
    tables = ["nodi", "containers", "deployments", "servizi_deployed", "montaggi"]
    return audits.audit_domains(load_catalog(spark, root, tables))


def reconcile_replicas(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile_replicas(load_catalog(spark, root, ["servizi", "containers"]))


def reconcile_service_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile_service_counts(load_catalog(spark, root, ["deployments", "servizi_deployed"]))


def deployment_history(spark: SparkSession, root: str) -> DataFrame:
    return lineage.deployment_history(load_catalog(spark, root, ["deployments"]))


def audit_version_cycles(spark: SparkSession, root: str) -> DataFrame:
    return lineage.audit_version_cycles(load_catalog(spark, root, ["deployments"]))


def version_chain_summary(spark: SparkSession, root: str) -> DataFrame:
    return lineage.version_chain_summary(load_catalog(spark, root, ["deployments"]))


def version_tips(spark: SparkSession, root: str) -> DataFrame:
    return lineage.version_tips(load_catalog(spark, root, ["deployments"]))


def _publish(spark: SparkSession, job: str, change: changes.Change) -> str:
    """Write a change's tables as one published snapshot in a fresh folder for this run."""
    try:
        return write_snapshot(spark, new_output_dir(spark, job), change.tables)
    finally:
        change.release()


def append_containers(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["containers", "container_changes", "servizi", "nodi"])
    folder = _publish(spark, "append_containers", changes.append_containers(cat))
    return read_snapshot_table(spark, folder, "report")


def delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["nodi", "containers", "developers", "servizi", "deployments"])
    return changes.delete_blockers(cat)


def delete_services_cascade(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["servizi", "containers", "montaggi", "servizi_deployed"])
    change = changes.delete_services_cascade(cat)
    folder = _publish(spark, "delete_services_cascade", change)
    written = read_snapshot(spark, folder, list(change.tables))
    after = [
        written[t].groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("rows_after"))
        for t in change.tables
    ]
    rows_after = after[0]
    for a in after[1:]:
        rows_after = rows_after.unionByName(a)
    return change.report.join(rows_after, "table_name").select("table_name", "rows_before", "rows_after")


def delete_deployments_detach(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["deployments", "servizi_deployed"])
    folder = _publish(spark, "delete_deployments_detach", changes.delete_deployments_detach(cat))
    return read_snapshot_table(spark, folder, "report")


def decommission_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["nodi", "containers", "volumi_locali", "montaggi", "allocazioni_distribuite"])
    folder = _publish(spark, "decommission_nodes", changes.decommission_nodes(cat))
    return read_snapshot_table(spark, folder, "report")


def apply_container_changes(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["containers", "container_changes", "servizi"])
    folder = _publish(spark, "apply_container_changes", changes.apply_container_changes(cat))
    return read_snapshot_table(spark, folder, "containers")


def register_deployments(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["deployments", "servizi_deployed", "servizi"])
    folder = _publish(spark, "register_deployments", changes.register_deployments(cat))
    return read_snapshot_table(spark, folder, "report")


def repair_stored_counters(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["servizi", "containers", "deployments", "servizi_deployed"])
    # Counted once for the repaired tables and the report.
    counts = materialize(reconcile.actual_replicas(cat), "replicas"), materialize(reconcile.actual_service_counts(cat), "members")
    servizi, deployments = reconcile.repaired_tables(cat, *counts)
    repairs = reconcile.counter_repairs(cat, *counts)
    change = changes.Change(repairs, {"servizi": servizi, "deployments": deployments, "report": repairs})
    folder = _publish(spark, "repair_stored_counters", change)
    return read_snapshot_table(spark, folder, "report")


def inventory_root(spark: SparkSession) -> str:
    """Where published inventory snapshots live: `clusterlens.inventory.dir`, else the work folder."""
    return spark.conf.get("clusterlens.inventory.dir", None) or f"{work_root(spark)}/clusterlens/inventory"


def load_inventory(spark: SparkSession, root: str) -> DataFrame:
    return parquet.load_inventory(spark, root)


def save_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, INVENTORY)
    _, counts = snapshot.save_inventory_snapshot(spark, cat, f"{inventory_root(spark)}/raw", INVENTORY)
    return counts


def publish_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, INVENTORY)
    return publish.publish_inventory_snapshot(spark, cat, f"{inventory_root(spark)}/clean")


def audit_inventory(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, INVENTORY)
    return audit_plan.audit_inventory(spark, cat, new_output_dir(spark, "audit_inventory"))


REPORTS = {
    "developer_environment_spread": (reports.developer_environment_spread, {"min_replicas": int, "min_environments": int}),
    "developer_deployment_outcomes": (
        reports.developer_deployment_outcomes,
        {"seniority": str, "outcome": str, "min_avg_services": int},
    ),
    "container_storage": (reports.container_storage, {}),
    "read_only_containers": (reports.read_only_containers, {}),
    "critical_nodes": (reports.critical_nodes, {}),
}


def bound_reports(cat, params: dict | None = None, ordered: bool = True) -> dict[str, DataFrame]:
    """The five reports with their parameters bound; without `ordered`, the largest is not sorted.

    Parameters are given per report as {report: {name: value}} and are cast to the declared
    type before binding, as a prepared statement would.
    """
    if unknown := set(params or {}) - set(REPORTS):
        raise TypeError(f"no such report: {sorted(unknown)}")
    bound = {name: {} for name in REPORTS}
    for name, given in (params or {}).items():
        types = REPORTS[name][1]
        if unknown := set(given) - set(types):
            raise TypeError(f"{name} takes no parameter {sorted(unknown)}")
        bound[name] = {k: types[k](v) for k, v in given.items()}
    bound["container_storage"]["ordered"] = ordered
    shared = reports.with_shared_counts(cat)
    return {name: fn(shared, **bound[name]) for name, (fn, _) in REPORTS.items()}


def answer_reports(spark: SparkSession, snapshots: str, params: dict | None = None) -> DataFrame:
    """(report, row_values): the five reports over the newest snapshot published under `snapshots`.

    Filters on seniority and outcome skip the snapshot's other folders, and those on replica counts the
    files and row groups out of range.
    """
    folder = snapshot.published_snapshot(spark, snapshots)
    if folder is None:
        raise FileNotFoundError(f"no snapshot was published under {snapshots}")
    reports_by_name = bound_reports(read_snapshot(spark, folder, INVENTORY, snapshot.REPORT_LAYOUT), params, ordered=False)
    return union_all([df.select(F.lit(name).alias("report"), key_array(*df.columns).alias("row_values")) for name, df in reports_by_name.items()])


def reports_over_snapshot(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Publish a clean snapshot and answer the five reports from it."""
    snapshots = f"{inventory_root(spark)}/clean"
    publish.publish_inventory_snapshot(spark, load_catalog(spark, root, INVENTORY), snapshots)
    return answer_reports(spark, snapshots, params)


def publish_consistent_inventory(spark: SparkSession, root: str) -> DataFrame:
    return publish.publish_consistent_inventory(spark, load_catalog(spark, root, INVENTORY), f"{inventory_root(spark)}/consistent")


def export_reports(spark: SparkSession, cat, folder: str, params: dict | None = None) -> DataFrame:
    """Run the five reports and write each as CSV named after it, in place of an earlier one.

    Returns (report, row_count), counted from the files written.
    """
    counts = []
    for name, df in bound_reports(cat, params).items():
        path = csv.export_csv(df, folder, name)
        written = csv.read_csv(spark, path, df.schema)
        counts.append(written.groupBy().count().select(F.lit(name).alias("report"), F.col("count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_root(spark: SparkSession) -> str:
    """Where exports replace the last ones: `clusterlens.export.dir`, else the work folder."""
    return spark.conf.get("clusterlens.export.dir", None) or f"{work_root(spark)}/clusterlens/exports"


def export_reports_csv(spark: SparkSession, root: str) -> DataFrame:
    tables = [
        "servizi",
        "servizi_deployed",
        "deployments",
        "developers",
        "montaggi",
        *VOLUMES,
        "containers",
        "nodi",
    ]
    return export_reports(spark, load_catalog(spark, root, tables), export_root(spark))


def _generated(spark: SparkSession, root: str, fn, tables: list[str], n: int | None) -> DataFrame:
    """The new rows of one generator after `n` attempts, by default as many as it states."""
    return fn(load_catalog(spark, root, tables), seed=1, **({} if n is None else {"n": n}))


def generate_nodes(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_nodes, ["nodi"], n)


def generate_containers(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_containers, ["nodi", "servizi", "containers"], n)


def generate_local_volumes(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_local_volumes, ["nodi", "volumi_locali"], n)


def generate_global_volumes(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_global_volumes, ["volumi_globali"], n)


def generate_distributed_volumes(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_distributed_volumes, ["volumi_distribuiti"], n)


def generate_allocations(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    tables = ["nodi", "volumi_distribuiti", "allocazioni_distribuite"]
    return _generated(spark, root, generate.generate_allocations, tables, n)


def generate_global_mounts(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_global_mounts, ["containers", "volumi_globali", "montaggi"], n)


def generate_local_mounts(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return _generated(spark, root, generate.generate_local_mounts, ["volumi_locali", "containers", "montaggi"], n)


def generate_distributed_mounts(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    tables = ["volumi_distribuiti", "allocazioni_distribuite", "containers", "montaggi"]
    return _generated(spark, root, generate.generate_distributed_mounts, tables, n)


def generate_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Grow the whole inventory by about its own size and publish the generated rows as a snapshot."""
    tables = ["nodi", "servizi", "containers", *VOLUMES, "allocazioni_distribuite", "montaggi"]
    cat = load_catalog(spark, root, tables)
    counts = parquet.table_row_counts(cat).collect()
    per_table = {r["table_name"]: r["row_count"] for r in counts}
    sizes = {step: per_table["montaggi" if step.startswith("montaggi") else step] for step, _ in generate.INVENTORY_ORDER}
    snapshots = new_output_dir(spark, "generate_inventory")
    sid, folder = snapshot.new_snapshot(snapshots)

    def write_step(rows: DataFrame, step: str) -> DataFrame:
        # Later steps draw from the snapshot's own tables, so nothing is written twice.
        snapshot.write_table(rows, f"{folder}/{step}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{step}")

    generated = generate.generate_inventory(cat, sizes, seed=1, materialize=write_step)
    snapshot.mark_published(spark, snapshots, sid, folder, generated)
    written = read_snapshot(spark, folder, list(generated))
    return parquet.table_row_counts(written)


def _stream_folder(spark: SparkSession, job: str) -> str:
    """Where a streaming job keeps its progress and output.

    With `clusterlens.stream.dir` set, a job resumes where its last run over that folder ended;
    use one such folder per feed. Without it every call reads the feed from its start.
    """
    kept = spark.conf.get("clusterlens.stream.dir", None)
    return f"{kept.rstrip('/')}/{job}" if kept else new_output_dir(spark, job)


def _stream_paths(spark: SparkSession, job: str) -> streaming.StreamPaths:
    return streaming.StreamPaths.under(_stream_folder(spark, job))


def stream_change_dedup(spark: SparkSession, root: str) -> DataFrame:
    return streaming.run_change_dedup(table_file_stream(spark, root), _stream_paths(spark, "stream_change_dedup"))


def stream_late_changes(spark: SparkSession, root: str) -> DataFrame:
    return streaming.run_late_changes(table_file_stream(spark, root), _stream_paths(spark, "stream_late_changes"))


def stream_changes_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = _stream_folder(spark, "stream_changes_hourly")
    closed, watermark = streaming.run_changes_hourly(
        table_file_stream(spark, root),
        streaming.StreamPaths.under(f"{base}/hourly"),
        streaming.StreamPaths.under(f"{base}/late"),
    )
    feed = parquet.read_table(spark, root, "container_changes")
    # A resumed run without new events knows no watermark: what was written as final tells.
    still_open = streaming.open_windows(feed, watermark).join(closed, ["nome_servizio", "window_start"], "left_anti")
    return closed.unionByName(still_open)


def stream_container_state(spark: SparkSession, root: str) -> DataFrame:
    return streaming.run_container_state(table_file_stream(spark, root), _stream_paths(spark, "stream_container_state"))


def stream_replica_drift(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["containers", "servizi"])
    per_service, _ = streaming.run_live_counts(
        table_file_stream(spark, root), cat["containers"], _stream_paths(spark, "stream_replica_drift")
    )
    return streaming.replica_drift(cat["servizi"], per_service)


def stream_node_load(spark: SparkSession, root: str) -> DataFrame:
    cat = load_catalog(spark, root, ["containers"])
    _, per_node = streaming.run_live_counts(
        table_file_stream(spark, root), cat["containers"], _stream_paths(spark, "stream_node_load")
    )
    return streaming.node_load(per_node)


def deployment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    return model.deployment_failure_model(load_catalog(spark, root, ["deployments", "developers", "servizi_deployed"]))


def mount_path_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return paths.mount_path_conflicts(load_catalog(spark, root, MOUNT_TABLES))


def node_storage_pressure(spark: SparkSession, root: str) -> DataFrame:
    return inventory.node_storage_pressure(load_catalog(spark, root, ["nodi", "containers", *MOUNT_TABLES]))


def unmounted_local_volumes(spark: SparkSession, root: str) -> DataFrame:
    return inventory.unmounted_local_volumes(load_catalog(spark, root, ["montaggi", "containers", "volumi_locali"]))


def service_image_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.service_image_audit(load_catalog(spark, root, ["servizi", "containers"]))


def single_node_services(spark: SparkSession, root: str) -> DataFrame:
    return inventory.single_node_services(load_catalog(spark, root, ["servizi", "containers"]))


def resolve_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every logged file access with its volume, physical path and whether the mount allows it."""
    accesses = spark.read.parquet(parquet.table_path(root, "accesses"))
    return paths.resolve_paths(load_catalog(spark, root, MOUNT_TABLES), accesses)


def container_history(spark: SparkSession, root: str) -> DataFrame:
    return timeline.container_history(load_catalog(spark, root, ["container_changes"]))


def service_availability(spark: SparkSession, root: str) -> DataFrame:
    return timeline.service_availability(load_catalog(spark, root, ["servizi", "containers", "container_changes"]))


def evacuation_plan(spark: SparkSession, root: str, hostnames: list[str] | None = None) -> DataFrame:
    tables = ["nodi", "containers", "montaggi", "volumi_locali", "allocazioni_distribuite"]
    return placement.evacuation_plan(load_catalog(spark, root, tables), hostnames)


def node_loss_impact(spark: SparkSession, root: str) -> DataFrame:
    tables = ["nodi", "containers", "montaggi", "volumi_locali", "volumi_distribuiti", "allocazioni_distribuite"]
    return placement.node_loss_impact(load_catalog(spark, root, tables))


def rollback_targets(spark: SparkSession, root: str) -> DataFrame:
    return lineage.rollback_targets(load_catalog(spark, root, ["deployments"]))


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    return lineage.version_changes(load_catalog(spark, root, ["deployments", "servizi_deployed"]))


def _accesses(spark: SparkSession, root: str) -> DataFrame:
    """The log of container file accesses."""
    return spark.read.parquet(parquet.table_path(root, "accesses"))


def excess_permissions(spark: SparkSession, root: str) -> DataFrame:
    return paths.excess_permissions(load_catalog(spark, root, MOUNT_TABLES), _accesses(spark, root))


def volume_last_use(spark: SparkSession, root: str) -> DataFrame:
    return paths.volume_last_use(load_catalog(spark, root, MOUNT_TABLES), _accesses(spark, root))


def node_file_traffic(spark: SparkSession, root: str) -> DataFrame:
    return timeline.node_file_traffic(load_catalog(spark, root, ["containers", "container_changes"]), _accesses(spark, root))


def live_releases(spark: SparkSession, root: str) -> DataFrame:
    return lineage.live_releases(load_catalog(spark, root, ["deployments", "servizi_deployed"]))


def backup_groups(spark: SparkSession, root: str) -> DataFrame:
    return sharing.backup_groups(load_catalog(spark, root, MOUNT_TABLES))


def compromise_reach(spark: SparkSession, root: str, services: list[str] | None = None) -> DataFrame:
    return sharing.compromise_reach(load_catalog(spark, root, ["montaggi"]), services)


def daily_container_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """What each day of the change feed changed; a `store` named again goes on after its last day."""
    cat = load_catalog(spark, root, ["containers", "container_changes"])
    return daily.add_days(cat, store or new_output_dir(spark, "daily_container_snapshots"))
