"""History, availability, evacuation, node loss, rollbacks and unused permissions on small made-up inventories."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from clusterlens.catalog import Catalog
from clusterlens.operators import lineage, paths, placement, timeline
from clusterlens.sources.rows import load_rows


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def event(number, op, hour, stato=None, host=None, name="c1", service="web", seq=None):
    return {
        "change_id": number, "op": op, "nome": name, "nome_servizio": service, "stato": stato, "hostname_nodo": host,
        "seq": seq or number, "changed_at": at(hour), "received_at": at(hour),
    }


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def hours(value):
    return None if value is None else (value - at(0).replace(tzinfo=None)).total_seconds() / 3600


def test_history_joins_equal_states_and_leaves_the_last_one_open(spark):
    events = [
        event(1, "remove", 0), event(2, " ADD ", 1, "created", "n1"), event(3, "update", 2, "created", "n1"), event(4, "update", 3, None, "n1"),
        event(5, "update", 4, None, "n1"), event(6, "remove", 5), event(7, "remove", 6), event(9, "update", 7, "running", "n2"),
        # Overtaken at the same instant, redelivered, and an operation that does not exist.
        event(8, "update", 7, "paused", "n9"), event(9, "update", 7, "running", "n2"), event(10, "restart", 8, "x", "x"),
        event(11, "add", 2, "running", None, name="c2"), event(12, "remove", 3, name="c2"),
    ]
    cat = load_rows(spark, {"container_changes": list(reversed(events))})
    got = [(r.nome, hours(r.valid_from), hours(r.valid_to), r.stato, r.hostname_nodo) for r in timeline.container_history(cat).collect()]
    assert sorted(got, key=str) == [
        ("c1", 1, 3, "created", "n1"), ("c1", 3, 5, None, "n1"), ("c1", 7, None, "running", "n2"), ("c2", 2, 3, "running", None),
    ]


def test_availability_over_slices_of_any_length(spark):
    service = lambda nome: {"nome": nome, "immagine": "i", "num_repliche": 1, "username_developer": "d"}
    container = lambda name, service, state: {"nome": name, "stato": state, "hostname_nodo": "n", "nome_servizio": service}
    cat = load_rows(
        spark,
        {
            "servizi": [service(s) for s in ("web", "still", "idle")],
            "containers": [container("c1", "web", "running"), container("c1", "web", "running"), container("s", "still", "running"), container("i", "idle", "Running")],
            "container_changes": [
                event(1, "add", 0, "running", "n", name="c2"), event(2, "remove", 4), event(3, "remove", 6, name="c2"),
                # Stops and another starts at one instant: never none in between.
                event(4, "add", 30, "running", "n", name="c3"), event(5, "remove", 40, name="c3"), event(6, "add", 40, "running", "n", name="c4"),
                event(7, "remove", 50, name="c4"), event(8, "add", 50, "paused", "n", name="x", service="unknown"),
            ],
        },
    )
    want = [("idle", 0, 0, 0, 50 * 3600), ("still", 50 * 3600, 1, 1, 0), ("web", 30 * 3600, 2, 0, 24 * 3600)]
    for seconds in (60, 3600, 10**6):
        got = timeline.service_availability(cat, seconds)
        assert rows(got, "nome", "running_seconds", "peak_running", "lowest_running", "down_seconds") == want
    single = cat.replace(container_changes=cat["container_changes"].where("change_id = 1"))
    assert timeline.service_availability(single).count() == 0


def _cluster(spark) -> Catalog:
    node = lambda name, state: {"hostname": name, "indirizzo_ip": "10.0.0.1", "stato": state, "sistema_operativo": "linux", "username_admin": "a"}
    container = lambda name, host, service="web", state="running": {"nome": name, "stato": state, "hostname_nodo": host, "nome_servizio": service}
    mount = lambda name, volume, kind, service="web": {
        "path_montaggio": "/d", "permessi": "rw-", "container_nome": name, "container_nome_servizio": service, "nome_volume": volume, "tipo_volume": kind,
    }
    volume = {"dimensione": 7, "path_fisico": "/v"}
    return load_rows(
        spark,
        {
            "nodi": [node("down", "Down"), node("drain", "Drain"), node("r1", "Ready"), node("r2", "Ready"), node("r3", "Ready"), node("odd", "ready")],
            "containers": [container(f"free{i}", "down") for i in range(7)]
            + [container("both", "down"), container("far", "drain"), container("far", "drain"), container("lost", "drain"), container("stays", "r1", "api")],
            "montaggi": [
                mount("both", "d1", "distribuito"), mount("both", "d2", "distribuito"), mount("both", "d1", "distribuito"), mount("both", "g", "globale"),
                mount("far", "l1", "locale"), mount("lost", "nowhere", "locale"), mount("free0", "g", "globale"), mount("stays", "d3", "distribuito", "api"),
            ],
            "volumi_locali": [{"nome": "l1", "hostname_nodo": "drain", **volume}, {"nome": "d1", "hostname_nodo": "r3", **volume}],
            "volumi_distribuiti": [{"nome": n, **volume} for n in ("d1", "d2", "d3")],
            "allocazioni_distribuite": [
                {"hostname_nodo": h, "nome_volume": v}
                for h, v in [("r1", "d1"), ("r2", "d1"), ("down", "d1"), ("r2", "d2"), ("r3", "d2"), ("odd", "d2"), ("r1", "d3"), ("r1", "d3")]
            ],
        },
    )


def test_evacuation_respects_volumes_and_spreads_the_rest(spark):
    cat = _cluster(spark)
    plan = {r.nome: (r.open_nodes, r.target) for r in placement.evacuation_plan(cat).collect()}
    assert plan["both"] == (1, "r2") and plan["far"] == (0, None) and plan["lost"] == (0, None) and len(plan) == 10
    free = [plan[f"free{i}"] for i in range(7)]
    spread = Counter(target for _, target in free)
    assert {n for n, _ in free} == {3} and set(spread) == {"r1", "r2", "r3"} and max(spread.values()) - min(spread.values()) <= 1
    assert {r.nome: (r.open_nodes, r.target) for r in placement.evacuation_plan(cat, ["r1"]).collect()} == {"stays": (0, None)}
    none_ready = cat.replace(nodi=cat["nodi"].where("stato != 'Ready'"))
    assert {(r.open_nodes, r.target) for r in placement.evacuation_plan(none_ready).collect()} == {(0, None)}


def test_node_loss_counts_what_exists_nowhere_else(spark):
    got = rows(placement.node_loss_impact(_cluster(spark)), "hostname", "stopped_services", "lost_volumes", "lost_kb", "services_losing_data")
    assert got == [("down", 0, 0, 0, 0), ("drain", 0, 1, 7, 1), ("odd", 0, 0, 0, 0), ("r1", 1, 1, 7, 1), ("r2", 0, 0, 0, 0), ("r3", 0, 1, 7, 0)]


def _deployment(name, outcome, previous=None, env="prod"):
    return {
        "nome": name, "esito": outcome, "ambiente": env, "num_servizi": 1, "username_developer": "d",
        "nome_versione_precedente": previous and previous[0], "ambiente_versione_precedente": previous and previous[1],
    }


def test_rollback_finds_the_nearest_success_in_the_same_environment(spark):
    deep = [_deployment(f"v{i}", "success" if i == 3 else "failed", (f"v{i - 1}", "prod") if i else None) for i in range(150)]
    others = [
        _deployment("a", "success"), _deployment("b", "success", ("a", "prod"), "test"), _deployment("c", "failed", ("b", "test")),
        # A loop with a success on it, one without, and a link to a version that is not there.
        _deployment("x", "failed", ("y", "prod")), _deployment("y", "success", ("z", "prod")), _deployment("z", "failed", ("x", "prod")),
        _deployment("p", "failed", ("q", "prod")), _deployment("q", "failed", ("p", "prod")), _deployment("r", "failed", ("gone", "prod")),
    ]
    got = {r.nome: (r.target_nome, r.versions_back) for r in lineage.rollback_targets(load_rows(spark, {"deployments": deep + others})).collect()}
    assert got["v149"] == ("v3", 146) and got["v4"] == ("v3", 1) and got["v2"] == (None, None) and "v3" not in got
    assert got["c"] == ("a", 2) and got["x"] == ("y", 1) and got["z"] == ("y", 2) and got["p"] == got["r"] == (None, None)


def test_version_changes_list_both_sides(spark):
    member = lambda service, name: {"nome_servizio": service, "nome_deployment": name, "ambiente_deployment": "prod"}
    cat = load_rows(
        spark,
        {
            "deployments": [_deployment("v1", "success"), _deployment("v2", "success", ("v1", "prod")), _deployment("v3", "success", ("v2", "prod")), _deployment("v4", "failed", ("gone", "prod"))],
            "servizi_deployed": [member(s, d) for s, d in [("a", "v1"), ("b", "v1"), ("é", "v2"), ("b", "v2"), ("b", "v2"), ("Z", "v2")]],
        },
    )
    assert rows(lineage.version_changes(cat), "nome", "added", "removed", "kept") == [("v2", ["Z", "é"], ["a"], 1), ("v3", [], ["Z", "b", "é"], 0)]


def _mounts(spark) -> tuple[Catalog, object]:
    mount = lambda path, modes, volume: {
        "path_montaggio": path, "permessi": modes, "container_nome": "c", "container_nome_servizio": "web", "nome_volume": volume, "tipo_volume": "globale",
    }
    volume = lambda name: {"nome": name, "dimensione": 1, "path_fisico": f"/srv/{name}/", "indirizzo_ip_server": "10.0.0.1"}
    cat = load_rows(
        spark,
        {
            "montaggi": [mount("/data/", "rwx", "v1"), mount("/data", "rwx", "v1"), mount("/data/deep", "r--", "v2"), mount("/unused", "rw-", "v3"), mount("/ghost", "rw-", "none"), mount("/bad", "w--", "v4")],
            "volumi_globali": [volume(f"v{i}") for i in range(1, 5)], "volumi_locali": [], "volumi_distribuiti": [],
        },
    )
    accesses = [("/data/x", "r"), ("/data", "w"), ("/data/deep/er/", "r"), ("/data/deep", "w"), ("/data-old", "r"), ("/ghost/x", "r")]
    table = [(i, "c", "web", path, mode) for i, (path, mode) in enumerate(accesses)]
    return cat, spark.createDataFrame(table, "access_id long, container_nome string, container_nome_servizio string, path string, mode string")


def test_accesses_resolve_to_the_deepest_mount(spark):
    got = rows(paths.resolve_paths(*_mounts(spark)), "access_id", "nome_volume", "physical_path", "allowed")
    assert got == [
        (0, "v1", "/srv/v1/x", True), (1, "v1", "/srv/v1", True), (2, "v2", "/srv/v2/er", True), (3, "v2", "/srv/v2", False), (4, None, None, False), (5, None, None, False),
    ]


def test_excess_permissions_keep_what_was_used(spark):
    got = rows(paths.excess_permissions(*_mounts(spark)), "path_montaggio", "permessi", "accesses", "needed")
    assert got == [("/data", "rwx", 2, "rw-"), ("/unused", "rw-", 0, "---")]
