"""Set-based changes: laws and edge cases on small inventories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clusterlens.operators import changes
from clusterlens.sources.rows import load_rows
from tests.test_audits import clean_rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _event(cid, op, nome, svc, stato="created", host="n1", seq=1, minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return {"change_id": cid, "op": op, "nome": nome, "nome_servizio": svc, "stato": stato, "hostname_nodo": host,
            "seq": seq, "changed_at": at, "received_at": at}


def test_append_validates_before_comparing_keys(spark):
    feed = [
        _event(1, "ADD ", "new", "web", host="nowhere", seq=1),  # invalid first ...
        _event(2, "add", "new", "web", seq=2),  # ... does not hide this valid one
        _event(3, "add", "new", "web", seq=3),  # a later duplicate of the same key
        _event(3, "add", "new", "web", seq=3),  # a redelivered copy
        _event(4, "add", "c1", "web"),  # already exists
        _event(5, "add", "x" * 65, "web"),
        _event(6, "add", "y", "nosuch"),
        _event(7, "add", "z", "web", stato=None),
        _event(8, "update", "c1", "web"),
    ]
    cat = load_rows(spark, {**clean_rows(), "container_changes": feed})
    change = changes.append_containers(cat)
    got = {r.change_id: (r.accepted, r.reason) for r in change.report.collect()}
    assert got == {
        1: (False, "unknown_node"),
        2: (True, None),
        3: (False, "duplicate_key"),
        4: (False, "duplicate_key"),
        5: (False, "too_long"),
        6: (False, "unknown_service"),
        7: (False, "null"),
    }
    assert change.tables["containers"].count() == 3
    assert change.tables["rejected"].count() + 1 == len(got)


def test_cascade_leaves_no_row_naming_a_deleted_service(spark):
    cat = load_rows(spark, clean_rows())
    change = changes.delete_services_cascade(cat, spark.createDataFrame([("web",)], "nome string"))
    t = change.tables
    assert t["servizi"].where(F.col("nome") == "web").count() == 0
    assert t["containers"].where(F.col("nome_servizio") == "web").count() == 0
    assert t["montaggi"].where(F.col("container_nome_servizio") == "web").count() == 0
    assert t["servizi_deployed"].where(F.col("nome_servizio") == "web").count() == 0
    assert t["montaggi"].count() == 2 and t["containers"].count() == 1


def test_detach_clears_links_of_successors_only(spark):
    rows = clean_rows()
    rows["deployments"] += [
        {"nome": "next", "esito": "success", "ambiente": "test", "num_servizi": 1, "username_developer": "ann",
         "nome_versione_precedente": "rel", "ambiente_versione_precedente": "test"},
        {"nome": "half", "esito": "success", "ambiente": "test", "num_servizi": 1, "username_developer": "ann",
         "nome_versione_precedente": "rel", "ambiente_versione_precedente": None},
    ]
    cat = load_rows(spark, rows)
    keys = spark.createDataFrame([("rel", "test")], "nome string, ambiente string")
    change = changes.delete_deployments_detach(cat, keys)
    assert [tuple(r) for r in change.report.collect()] == [("next", "test", "rel", "test")]
    kept = {r.nome: (r.nome_versione_precedente, r.ambiente_versione_precedente)
            for r in change.tables["deployments"].collect()}
    assert kept == {"next": (None, None), "half": ("rel", None)}
    assert change.tables["servizi_deployed"].count() == 0


def test_decommission_blocks_nodes_with_containers(spark):
    rows = clean_rows()
    rows["nodi"].append({"hostname": "n3", "indirizzo_ip": "10.0.0.3", "stato": "Down", "sistema_operativo": "linux",
                         "username_admin": "ops"})
    rows["volumi_locali"].append({"nome": "v3", "dimensione": 1, "path_fisico": "/v3", "hostname_nodo": "n3"})
    rows["montaggi"].append({"path_montaggio": "/x", "permessi": "r--", "container_nome": "c1",
                             "container_nome_servizio": "web", "nome_volume": "v3", "tipo_volume": "locale"})
    rows["allocazioni_distribuite"].append({"hostname_nodo": "n3", "nome_volume": "d1"})
    cat = load_rows(spark, rows)
    hosts = spark.createDataFrame([("n1",), ("n3",), ("absent",)], "hostname string")
    change = changes.decommission_nodes(cat, hosts)
    got = {r.hostname: tuple(r)[1:] for r in change.report.collect()}
    assert got == {"n1": (False, 1, 0, 0, 0), "n3": (True, 0, 1, 1, 1)}
    assert {r.hostname for r in change.tables["nodi"].collect()} == {"n1", "n2"}
    assert change.tables["montaggi"].count() == 3


def test_feed_application_keeps_the_newest_event_and_protects_services(spark):
    rows = clean_rows()
    feed = [
        _event(1, "update", "c1", "web", stato="paused", host="n2", seq=5, minutes=10),
        _event(2, "update", "c1", "web", stato="dead", host="n1", seq=4, minutes=20),  # older seq loses
        _event(3, "remove", "c1", "db", stato=None, host=None, seq=9),  # would empty db: rejected
        _event(4, " Add", "c2", "web", stato="created", host="n1", seq=1),
    ]
    cat = load_rows(spark, {**rows, "container_changes": feed})
    change = changes.apply_container_changes(cat)
    got = {(r.nome, r.nome_servizio): (r.stato, r.hostname_nodo) for r in change.report.collect()}
    assert got == {("c1", "web"): ("paused", "n2"), ("c1", "db"): ("running", "n2"), ("c2", "web"): ("created", "n1")}
    assert [r.change_id for r in change.tables["rejected"].collect()] == [3]
    assert {r.nome: r.num_repliche for r in change.tables["servizi"].collect()} == {"web": 2, "db": 1}


def test_generic_cascade_follows_the_references(spark):
    import pytest

    cat = load_rows(spark, clean_rows())
    after = changes.delete_cascade(cat, "servizi", spark.createDataFrame([("web",)], "nome string"))
    assert after["servizi"].count() == 1
    assert after["containers"].where("nome_servizio = 'web'").count() == 0
    assert after["montaggi"].where("container_nome_servizio = 'web'").count() == 0
    assert after["servizi_deployed"].where("nome_servizio = 'web'").count() == 0
    assert after["volumi_locali"].count() == 1  # volumes outlive their mounts

    with pytest.raises(changes.DeleteBlocked) as blocked:
        changes.delete_cascade(cat, "nodi", spark.createDataFrame([("n1",)], "hostname string"))
    assert [tuple(r) for r in blocked.value.blockers.collect()] == [("nodi", "containers", ["c1", "web"])]

    gone = changes.delete_cascade(cat, "volumi_distribuiti", spark.createDataFrame([("d1",)], "nome string"))
    assert gone["allocazioni_distribuite"].count() == 0
    assert gone["montaggi"].where("tipo_volume = 'distribuito'").count() == 0
    assert gone["montaggi"].count() == 2


def test_generic_append_and_detach(spark):
    cat = load_rows(spark, clean_rows())
    batch = spark.createDataFrame(
        [("s1", "img", 0, "ann", 1), ("s2", None, 2, "zed", 2), ("s2", "img", 2, "ann", 3), ("web", "i", 1, "ann", 4)],
        "nome string, immagine string, num_repliche short, username_developer string, n long",
    )
    change = changes.append_rows(cat, "servizi", batch, ["n"])
    got = {r.n: (r.accepted, r.reason) for r in change.report.collect()}
    assert got == {1: (False, "check"), 2: (False, "null"), 3: (True, None), 4: (False, "duplicate_key")}
    rows = clean_rows()
    rows["deployments"].append({"nome": "next", "esito": "success", "ambiente": "test", "num_servizi": 1,
                                "username_developer": "ann", "nome_versione_precedente": "rel",
                                "ambiente_versione_precedente": "test"})
    after = changes.delete_cascade(load_rows(spark, rows), "deployments",
                                   spark.createDataFrame([("rel", "test")], "nome string, ambiente string"))
    assert [tuple(r)[5:] for r in after["deployments"].collect()] == [(None, None)]
    assert after["servizi_deployed"].count() == 0


def test_counters_may_outgrow_sixteen_bits(spark):
    cat = load_rows(spark, {**clean_rows(), "container_changes": [_event(1, "update", "c1", "web", seq=1)]})
    many = spark.range(33_000).select(
        F.concat(F.lit("many"), "id").alias("nome"), F.lit("web").alias("nome_servizio"),
        F.lit("running").alias("stato"), F.lit("n1").alias("hostname_nodo"),
    )
    had = cat["containers"].where("nome_servizio = 'web'").select("nome").distinct().count()
    change = changes.apply_container_changes(cat.replace(containers=cat["containers"].unionByName(many)))
    counters = {r.nome: r.num_repliche for r in change.tables["servizi"].collect()}
    assert counters["web"] == 33_000 + had
    change.release()
