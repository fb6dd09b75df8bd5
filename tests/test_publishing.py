"""Publishing an inventory whose references resolve, and answering reports from a published snapshot."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.operators import audits
from clusterlens.plans import jobs, publish
from clusterlens.schema import INVENTORY
from clusterlens.sources import snapshot
from clusterlens.sources.parquet import load_catalog
from clusterlens.sources.rows import load_rows

AUDITS = (audits.audit_primary_keys, audits.audit_not_null, audits.audit_checks, audits.audit_types, audits.audit_foreign_keys)


def _inventory(spark):
    """A made-up inventory: one missing developer and one missing node take other rows with them."""
    service = lambda nome, dev: {"nome": nome, "immagine": "img", "num_repliche": 1, "username_developer": dev}
    deployment = lambda nome, dev, link=(None, None): {
        "nome": nome, "esito": "success", "ambiente": "test", "num_servizi": 1, "username_developer": dev,
        "nome_versione_precedente": link[0], "ambiente_versione_precedente": link[1],
    }
    mount = lambda container, service, volume, kind: {
        "path_montaggio": "/d", "permessi": "r--", "container_nome": container, "container_nome_servizio": service,
        "nome_volume": volume, "tipo_volume": kind,
    }
    volume = {"dimensione": 5, "path_fisico": "/v"}
    return load_rows(
        spark,
        {
            "developers": [{"username": "ada", "password": "x", "anzianita": "senior"}, {"username": "bad", "password": "x", "anzianita": None}],
            "servizi": [service("web", "ada"), service("lost", "bad"), service("gone", "nobody")],
            "deployments": [
                deployment("v1", "bad"), deployment("v2", "ada", ("v1", "test")), deployment("v3", "ada", ("v2", "test")),
                deployment("half", "ada", ("v1", None)), deployment("self", "ada", ("self", "test")),
            ],
            "servizi_deployed": [
                {"nome_servizio": s, "nome_deployment": d, "ambiente_deployment": "test"} for s, d in [("web", "v2"), ("lost", "v2"), ("web", "v1")]
            ],
            "nodi": [{"hostname": "n1", "indirizzo_ip": "10.0.0.1", "stato": "Ready", "sistema_operativo": "linux", "username_admin": "root"}],
            "containers": [
                {"nome": n, "stato": "running", "hostname_nodo": h, "nome_servizio": s}
                for n, h, s in [("c1", "n1", "web"), ("c2", "n2", "web"), ("c3", "n1", "lost")]
            ],
            "volumi_locali": [{"nome": "l1", "hostname_nodo": "n1", **volume}, {"nome": "l2", "hostname_nodo": "n2", **volume}],
            "volumi_globali": [{"nome": "g1", "indirizzo_ip_server": "10.0.0.9", **volume}],
            "volumi_distribuiti": [{"nome": "d1", **volume}],
            "allocazioni_distribuite": [{"hostname_nodo": h, "nome_volume": v} for h, v in [("n1", "d1"), ("n2", "d1"), ("n1", "d2")]],
            "montaggi": [
                mount("c1", "web", "l1", "locale"), mount("c1", "web", "l2", "locale"), mount("c1", "web", "l1", "globale"),
                mount("c1", "web", "g1", "globale"), mount("c2", "web", "g1", "globale"), mount("c3", "lost", "d1", "distribuito"),
                mount("c1", "web", "g1", "nfs"),
            ],
        },
    )


def test_rows_that_lose_their_parent_go_and_links_are_cleared(spark):
    root = tempfile.mkdtemp(prefix="run-")
    report = {tuple(r) for r in publish.publish_consistent_inventory(spark, _inventory(spark), root).collect()}
    assert report == {
        ("developers", 2, 1, 0, 0), ("servizi", 3, 1, 2, 0), ("deployments", 5, 4, 1, 1), ("servizi_deployed", 3, 1, 2, 0), ("nodi", 1, 1, 0, 0),
        ("containers", 3, 1, 2, 0), ("volumi_locali", 2, 1, 1, 0), ("volumi_globali", 1, 1, 0, 0), ("volumi_distribuiti", 1, 1, 0, 0),
        ("allocazioni_distribuite", 3, 1, 2, 0), ("montaggi", 7, 2, 5, 0),
    }
    kept = snapshot.read_snapshot(spark, snapshot.published_snapshot(spark, root), INVENTORY, snapshot.REPORT_LAYOUT)
    links = {r.nome: (r.nome_versione_precedente, r.ambiente_versione_precedente) for r in kept["deployments"].collect()}
    assert links == {"v2": (None, None), "v3": ("v2", "test"), "half": ("v1", None), "self": ("self", "test")}
    assert all(audit(kept).count() == 0 for audit in AUDITS)


def test_a_dirty_export_passes_all_audits_once_published(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    cat = load_catalog(spark, odd, INVENTORY)
    report = publish.publish_consistent_inventory(spark, cat, root).collect()
    assert len(report) == len(INVENTORY) and sum(r.orphans for r in report) > 0
    kept = snapshot.read_snapshot(spark, snapshot.published_snapshot(spark, root), INVENTORY, snapshot.REPORT_LAYOUT)
    for audit in AUDITS:
        assert audit(kept).count() == 0, audit.__name__


def test_rows_with_keys_of_their_own_are_not_shuffled(spark):
    """Neither deciding on a clean table nor auditing its keys sorts or moves whole rows to join them."""
    rows = spark.range(50_000).select(F.col("id").cast("string").alias("hostname_nodo"), F.lit("v").alias("nome_volume"))
    cat = Catalog(spark, {"allocazioni_distribuite": rows})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        kept = publish.decide_rows(rows, "allocazioni_distribuite").where("reason IS NULL")
        for df in (kept, audits.audit_primary_keys(cat, ["allocazioni_distribuite"])):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin [_hash" in plan and "SortMergeJoin [_hash" not in plan
        assert kept.count() == 50_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_quarantined_rows_are_found_without_reading_the_table_again(spark, tmp_path):
    """Made-up allocations: one without a node, one that comes twice."""
    rows = [("n1", "v1"), ("n1", "v2"), ("n1", "v2"), (None, "v3")]
    spark.createDataFrame(rows, "hostname_nodo string, nome_volume string").write.parquet(f"{tmp_path}/export")
    decided = publish.decide_rows(spark.read.parquet(f"{tmp_path}/export"), "allocazioni_distribuite")
    quarantined = decided.where("reason IS NOT NULL")
    assert sorted((r.reason, r.nome_volume) for r in quarantined.collect()) == [("null", "v3"), ("repeat", "v2")]
    assert decided.where("reason IS NULL").count() == 2
    assert not [f for f in quarantined.inputFiles() if "/export/" in f]


def test_reports_share_what_they_count(spark, odd, tmp_path):
    """All reports together read the mounts and the containers of a snapshot once, before they are answered."""
    snapshot.save_inventory_snapshot(spark, load_catalog(spark, odd, INVENTORY), str(tmp_path), INVENTORY)
    files = jobs.answer_reports(spark, str(tmp_path)).inputFiles()
    assert files and not [f for f in files if "/montaggi/" in f or "/containers/" in f]
