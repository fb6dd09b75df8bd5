"""Report semantics on small hand-built inventories."""

from __future__ import annotations

from decimal import Decimal

from clusterlens.operators import inventory, mounts
from clusterlens.sources.rows import load_rows


def _mount(cn, cs, vol, kind, perm="r--", path="/data"):
    return {
        "container_nome": cn,
        "container_nome_servizio": cs,
        "nome_volume": vol,
        "tipo_volume": kind,
        "permessi": perm,
        "path_montaggio": path,
    }


def mount_catalog(spark):
    return load_rows(
        spark,
        {
            "volumi_locali": [{"nome": "shared", "dimensione": 10, "path_fisico": "/l", "hostname_nodo": "n1"}],
            "volumi_globali": [
                {"nome": "shared", "dimensione": 1000, "path_fisico": "/g", "indirizzo_ip_server": "10.0.0.1"},
                {"nome": "huge", "dimensione": 2_000_000_000, "path_fisico": "/h", "indirizzo_ip_server": "10.0.0.1"},
            ],
            "volumi_distribuiti": [{"nome": "d1", "dimensione": 0, "path_fisico": "/d"}],
            "montaggi": [
                # one name in two kinds takes the size of the mount's own kind
                _mount("web", "svc-a", "shared", "locale"),
                _mount("web", "svc-b", "shared", "globale"),
                # a volume shared by two containers, a repeated mount, two huge mounts
                _mount("db", "svc-a", "huge", "globale", "rw-"),
                _mount("db", "svc-a", "huge", "globale", "rw-"),
                _mount("job", "svc-a", "d1", "distribuito", "r-x"),
                _mount("job", "svc-a", "shared", "locale"),
                # unknown kind and missing volume drop out
                _mount("ghost", "svc-a", "shared", "Locale"),
                _mount("ghost", "svc-a", "nope", "locale"),
            ],
        },
    )


def test_mounts_with_size_joins_each_kind_to_its_own_table(spark):
    rows = {
        (r.container_nome, r.container_nome_servizio, r.tipo_volume): r.dimensione
        for r in mounts.mounts_with_size(mount_catalog(spark)).collect()
    }
    assert rows[("web", "svc-a", "locale")] == 10
    assert rows[("web", "svc-b", "globale")] == 1000
    assert ("ghost", "svc-a", "Locale") not in rows
    assert mounts.mounts_with_size(mount_catalog(spark)).count() == 6


def _deployments(user, sizes, outcome="failed"):
    return [
        {"nome": f"{user}-{i}", "ambiente": "test", "esito": outcome, "num_servizi": s, "username_developer": user}
        for i, s in enumerate(sizes)
    ]


def test_single_node_services_needs_replicas_and_one_known_host(spark):
    # A made-up placement: each service tests one way of being, or not being, on one node.
    services = [("solo", 3), ("solo", 3), ("spread", 2), ("single", 1), ("drifting", 2), ("empty", 4)]
    containers = [
        ("a", "solo", "n1"), ("b", "solo", "n1"), ("c", "solo", None),
        ("a", "spread", "n1"), ("b", "spread", "n2"),
        ("a", "single", "n1"),
        ("a", "drifting", None), ("b", "drifting", "n2"),
    ]
    cat = load_rows(
        spark,
        {
            "servizi": [{"nome": n, "immagine": "img", "num_repliche": r, "username_developer": "ann"} for n, r in services],
            "containers": [{"nome": c, "stato": "running", "hostname_nodo": h, "nome_servizio": s} for c, s, h in containers],
        },
    )
    out = {tuple(x) for x in inventory.single_node_services(cat).collect()}
    assert out == {("solo", 3, "n1", 2), ("drifting", 2, "n2", 1)}
