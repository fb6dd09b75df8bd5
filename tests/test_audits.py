"""Each audit finds the fault planted for it in a small inventory, and a clean one gives nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clusterlens.functions.columns import is_ipv4
from clusterlens.operators import audits, reconcile
from clusterlens.operators.lineage import audit_version_cycles
from clusterlens.schema import PERMISSION_PATTERN
from clusterlens.sources.rows import load_rows


def clean_rows():
    # A tiny consistent inventory, made up for the tests.
    return {
        "developers": [{"username": "ann", "password": "h" * 60, "anzianita": "senior"}],
        "servizi": [
            {"nome": "web", "immagine": "img:1", "num_repliche": 1, "username_developer": "ann"},
            {"nome": "db", "immagine": "img:2", "num_repliche": 1, "username_developer": "ann"},
        ],
        "deployments": [
            {"nome": "rel", "esito": "success", "ambiente": "test", "num_servizi": 2, "username_developer": "ann"},
        ],
        "servizi_deployed": [
            {"nome_servizio": "web", "nome_deployment": "rel", "ambiente_deployment": "test"},
            {"nome_servizio": "db", "nome_deployment": "rel", "ambiente_deployment": "test"},
        ],
        "nodi": [
            {"hostname": h, "indirizzo_ip": ip, "stato": "Ready", "sistema_operativo": "linux", "username_admin": "ops"}
            for h, ip in [("n1", "10.0.0.1"), ("n2", "10.0.0.2")]
        ],
        "containers": [
            {"nome": "c1", "stato": "running", "hostname_nodo": "n1", "nome_servizio": "web"},
            {"nome": "c1", "stato": "running", "hostname_nodo": "n2", "nome_servizio": "db"},
        ],
        "volumi_locali": [{"nome": "v1", "dimensione": 5, "path_fisico": "/v1", "hostname_nodo": "n1"}],
        "volumi_globali": [{"nome": "g1", "dimensione": 5, "path_fisico": "/g1", "indirizzo_ip_server": "10.0.0.9"}],
        "volumi_distribuiti": [{"nome": "d1", "dimensione": 5, "path_fisico": "/d1"}],
        "allocazioni_distribuite": [{"hostname_nodo": "n2", "nome_volume": "d1"}],
        "montaggi": [
            {"path_montaggio": "/data", "permessi": "rw-", "container_nome": "c1", "container_nome_servizio": "web",
             "nome_volume": "v1", "tipo_volume": "locale"},
            {"path_montaggio": "/shared", "permessi": "r--", "container_nome": "c1", "container_nome_servizio": "db",
             "nome_volume": "d1", "tipo_volume": "distribuito"},
            {"path_montaggio": "/g", "permessi": "r--", "container_nome": "c1", "container_nome_servizio": "db",
             "nome_volume": "g1", "tipo_volume": "globale"},
        ],
    }


ALL = [
    audits.audit_primary_keys,
    audits.audit_not_null,
    audits.audit_checks,
    audits.audit_types,
    audits.audit_foreign_keys,
    audits.audit_local_mounts,
    audits.audit_distributed_mounts,
    audits.audit_version_links,
    audits.audit_participation,
    audits.audit_subtype_keys,
    audits.audit_domains,
    audit_version_cycles,
]


@pytest.mark.parametrize("audit", ALL, ids=lambda f: f.__name__)
def test_clean_inventory_has_no_violation(spark, audit):
    assert audit(load_rows(spark, clean_rows())).count() == 0


def _with(**changes):
    rows = clean_rows()
    for table, fn in changes.items():
        rows[table] = fn(rows[table])
    return rows


def test_primary_keys_counts_copies_and_variants(spark):
    rows = _with(containers=lambda r: r + [dict(r[0]), {**r[0], "stato": "dead"}])
    out = [tuple(x) for x in audits.audit_primary_keys(load_rows(spark, rows)).collect()]
    assert out == [("containers", ["c1", "web"], 3, 2)]


def test_not_null_checks_and_types(spark):
    rows = _with(
        servizi=lambda r: [{**r[0], "immagine": None}, {**r[1], "num_repliche": 0, "immagine": "x" * 65}],
        nodi=lambda r: [{**r[0], "indirizzo_ip": "10.12.256.7"}, {**r[1], "stato": "ready"}],
    )
    cat = load_rows(spark, rows)
    assert [tuple(x) for x in audits.audit_not_null(cat).collect()] == [("servizi", "immagine", 1)]
    assert [tuple(x) for x in audits.audit_checks(cat).collect()] == [("servizi", ["db"], "num_repliche", 0)]
    assert [tuple(x) for x in audits.audit_types(cat).collect()] == [("servizi", "immagine", 1, 65)]
    domains = {(x.table_name, x.column_name, x.bad_value) for x in audits.audit_domains(cat).collect()}
    assert domains == {("nodi", "indirizzo_ip", "10.12.256.7"), ("nodi", "stato", "ready")}


def test_foreign_keys_exempt_null_parts_and_resolve_mounts_by_kind(spark):
    rows = _with(
        containers=lambda r: r + [{"nome": "c9", "stato": "running", "hostname_nodo": None, "nome_servizio": "web"},
                                  {"nome": "c8", "stato": "running", "hostname_nodo": "gone", "nome_servizio": "web"}],
        montaggi=lambda r: r + [{**r[0], "nome_volume": "g1"}],  # a global volume mounted as local
        deployments=lambda r: r + [{**r[0], "nome": "next", "nome_versione_precedente": "rel",
                                    "ambiente_versione_precedente": None}],
    )
    out = {(x.fk, tuple(x.key_values), x.child_rows) for x in audits.audit_foreign_keys(load_rows(spark, rows)).collect()}
    assert out == {("containers.hostname_nodo", ("gone",), 1), ("montaggi.nome_volume", ("g1",), 1)}
    links = {(x.nome, x.problem) for x in audits.audit_version_links(load_rows(spark, rows)).collect()}
    assert links == {("next", "half_null")}


def test_mount_placement(spark):
    rows = _with(
        containers=lambda r: [{**r[0], "hostname_nodo": "n2"}, r[1], {**r[1], "hostname_nodo": "n1"}],
    )
    cat = load_rows(spark, rows)
    local = [tuple(x) for x in audits.audit_local_mounts(cat).collect()]
    assert local == [("c1", "web", "v1", "n2", "n1")]
    dist = [tuple(x) for x in audits.audit_distributed_mounts(cat).collect()]
    assert dist == [("c1", "db", "d1", "n1")]


def test_participation_and_subtypes(spark):
    rows = _with(
        servizi=lambda r: r + [{"nome": "idle", "immagine": None, "num_repliche": 1, "username_developer": "ann"}],
        volumi_distribuiti=lambda r: r + [{"nome": "g1", "dimensione": 1, "path_fisico": "/x"}],
        developers=lambda r: r + [{"username": "ops", "password": "p", "anzianita": "lead"}],
        deployments=lambda r: r + [{**r[0], "ambiente": "produzione"}],
    )
    cat = load_rows(spark, rows)
    part = {(x.kind, tuple(x.key_values)) for x in audits.audit_participation(cat).collect()}
    assert part == {("service", ("idle",)), ("distributed_volume", ("g1",)), ("deployment", ("rel", "produzione"))}
    sub = {(x.family, x.name, tuple(x.kinds)) for x in audits.audit_subtype_keys(cat).collect()}
    assert sub == {("volume", "g1", ("distribuito", "globale")), ("user", "ops", ("admin", "developer"))}


def test_reconcile_counts_distinct_names_in_any_state(spark):
    rows = _with(
        containers=lambda r: r + [{**r[0], "stato": None}, {"nome": "c2", "stato": "dead", "hostname_nodo": "n1",
                                                             "nome_servizio": "web"}],
        servizi_deployed=lambda r: r + [dict(r[0])],
    )
    cat = load_rows(spark, rows)
    rep = {x.nome: (x.stored, x.actual, x.drift) for x in reconcile.reconcile_replicas(cat).collect()}
    assert rep == {"web": (1, 2, 1), "db": (1, 1, 0)}
    dep = [tuple(x) for x in reconcile.reconcile_service_counts(cat).collect()]
    assert dep == [("rel", "test", 2, 2, 0)]


def test_service_image_audit_flags_missing_and_over_long_images(spark):
    digest = "registry.local/team/web@sha256:" + "a" * 64  # made-up image references
    tag = "r/" + "x" * 63  # 65 characters, no digest
    rows = _with(
        servizi=lambda r: r
        + [
            {"nome": "pinned", "immagine": digest, "num_repliche": 1, "username_developer": "ann"},
            {"nome": "pinned", "immagine": digest, "num_repliche": 1, "username_developer": "ann"},
            {"nome": "blank", "immagine": "   ", "num_repliche": 1, "username_developer": "ann"},
            {"nome": "none", "immagine": None, "num_repliche": 1, "username_developer": "ann"},
            {"nome": "long", "immagine": tag, "num_repliche": 1, "username_developer": "ann"},
            {"nome": "edge", "immagine": "e" * 64, "num_repliche": 1, "username_developer": "ann"},
        ],
        containers=lambda r: r
        + [
            {"nome": "p1", "stato": "running", "hostname_nodo": "n1", "nome_servizio": "pinned"},
            {"nome": "p2", "stato": "Running", "hostname_nodo": "n1", "nome_servizio": "pinned"},
            {"nome": "p3", "stato": "dead", "hostname_nodo": "n2", "nome_servizio": "pinned"},
            {"nome": "p4", "stato": "running", "hostname_nodo": None, "nome_servizio": "pinned"},
            {"nome": "b1", "stato": None, "hostname_nodo": "n2", "nome_servizio": "blank"},
        ],
    )
    out = {tuple(x) for x in audits.service_image_audit(load_rows(spark, rows)).collect()}
    assert out == {
        ("pinned", digest, "over_long", len(digest), True, 4, 2, 2),
        ("blank", "   ", "missing", 3, False, 1, 0, 1),
        ("none", None, "missing", None, False, 0, 0, 0),
        ("long", tag, "over_long", 65, False, 0, 0, 0),
    }


def test_trailing_blanks_and_line_breaks_are_not_exact_values(spark):
    values = spark.createDataFrame([("r--",), ("r-- ",), ("r--\n",)], "permessi string")
    assert values.where(F.col("permessi").rlike(PERMISSION_PATTERN)).count() == 1
    hosts = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",), ("10.0.0.1 ",)], "ip string")
    assert hosts.where(is_ipv4("ip")).count() == 1
