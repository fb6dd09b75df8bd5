"""Backup groups, reach, live releases, traffic and last use against direct searches of the dirty tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clusterlens.plans import jobs
from clusterlens.sources.rows import load_rows
from clusterlens.operators import sharing

KINDS = {"locale": "volumi_locali", "globale": "volumi_globali", "distribuito": "volumi_distribuiti"}


def _rows(spark, root: str, table: str) -> list:
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def _mount(container: str, volume: str, modes: str, service: str = "web") -> dict:
    return {
        "path_montaggio": "/d", "permessi": modes, "container_nome": container, "container_nome_servizio": service,
        "nome_volume": volume, "tipo_volume": "globale",
    }


def test_backup_groups_over_long_chains(spark, odd):
    got = {(r.tipo_volume, r.nome): r for r in jobs.backup_groups(spark, odd).collect()}
    sizes = {(k, r.nome): r.dimensione for k, t in KINDS.items() for r in _rows(spark, odd, t)}
    root = {v: v for v in sizes}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    written = defaultdict(list)
    for m in _rows(spark, odd, "montaggi"):
        if m.permessi[1] == "w" and (m.tipo_volume, m.nome_volume) in sizes:
            written[m.container_nome, m.container_nome_servizio].append((m.tipo_volume, m.nome_volume))
    for volumes in written.values():
        for v in volumes:
            a, b = sorted((find(v), find(volumes[0])))
            root[b] = a
    count, kb = Counter(map(find, sizes)), Counter()
    for v, size in sizes.items():
        kb[find(v)] += size
    assert {v: ((r.group_tipo, r.group_nome), r.group_volumes, r.group_kb) for v, r in got.items()} == {
        v: (find(v), count[find(v)], kb[find(v)]) for v in sizes
    }
    # A made-up chain of 60 volumes in which each container writes to two neighbours.
    chain = [_mount(f"c{i}", f"v{(i + k) * 37 % 61:02}", "-w-") for i in range(59) for k in (0, 1)]
    volumes = [{"nome": f"v{i:02}", "dimensione": 1, "path_fisico": "/", "indirizzo_ip_server": "1"} for i in range(61)]
    cat = load_rows(spark, {"montaggi": chain, "volumi_globali": volumes, "volumi_locali": [], "volumi_distribuiti": []})
    assert Counter(r.group_volumes for r in sharing.backup_groups(cat).collect()) == {60: 60, 1: 1}


def test_reach_counts_the_fewest_steps(spark):
    mounts = [
        _mount("a", "v1", "rw-", "edge-gateway"), _mount("b", "v1", "r--"), _mount("b", "v2", "-w-"), _mount("c", "v2", "r-x"), _mount("c", "v1", "-w-"),
        _mount("d", "v2", "-w-"), _mount("e", "v3", "rwx"), _mount("c", "v4", "rwx"), _mount("f", "v4", "r--"), _mount("g", "v1", "r--"), _mount("g", "v4", "r--"),
    ]
    cat = load_rows(spark, {"montaggi": mounts + mounts[:3]})
    reach = lambda *services: {r.container_nome: r.hops for r in sharing.compromise_reach(cat, *services).collect()}
    assert reach() == {"a": 0, "b": 1, "g": 1, "c": 2, "f": 3}
    assert reach(["nobody"]) == {}


def test_traffic_is_counted_where_containers_were(spark, odd):
    got = {(r.hostname_nodo, r.day): (r.accesses, r.writes, r.containers) for r in jobs.node_file_traffic(spark, odd).collect()}
    events, hosts, want = defaultdict(dict), defaultdict(set), defaultdict(list)
    for e in sorted(_rows(spark, odd, "container_changes"), key=lambda e: (e.seq, e.change_id)):
        if (op := e.op.strip(" ").lower()) in ("add", "update", "remove"):
            events[e.nome, e.nome_servizio][e.changed_at] = None if op == "remove" else e.hostname_nodo
    for c in _rows(spark, odd, "containers"):
        hosts[c.nome, c.nome_servizio] |= {c.hostname_nodo} - {None}
    accesses = _rows(spark, odd, "accesses")
    for a in accesses:
        key = a.container_nome, a.container_nome_servizio
        before = [t for t in events[key] if t <= a.accessed_at]
        host = events[key][max(before)] if before else next(iter(hosts[key])) if len(hosts[key]) == 1 else None
        utc = a.accessed_at.astimezone(dt.timezone.utc) if a.accessed_at.tzinfo else a.accessed_at
        want[host, utc.date()].append((a.mode, key))
    assert got == {k: (len(v), sum(m == "w" for m, _ in v), len({c for _, c in v})) for k, v in want.items()}
    assert sum(n for n, _, _ in got.values()) == len(accesses)


def test_last_use_of_volumes(spark, odd):
    got = {(r.tipo_volume, r.nome): (r.accesses, r.last_used, r.last_written) for r in jobs.volume_last_use(spark, odd).collect()}
    mounts, used = defaultdict(list), defaultdict(dict)
    for m in _rows(spark, odd, "montaggi"):
        mounts[m.container_nome, m.container_nome_servizio].append((m.path_montaggio.rstrip("/"), m))
    for a in _rows(spark, odd, "accesses"):
        covering = [(p, m) for p, m in mounts[a.container_nome, a.container_nome_servizio] if a.path == p or a.path.startswith(p + "/")]
        for p, m in covering:
            if len(p) == max(len(q) for q, _ in covering) and a.mode in m.permessi:
                used[m.tipo_volume, m.nome_volume][a.access_id] = a.accessed_at, a.mode
    want = {}
    for volume in got:
        uses = used[volume].values()
        want[volume] = len(uses), max((t for t, _ in uses), default=None), max((t for t, mode in uses if mode == "w"), default=None)
    assert got == want and sum(n for n, _, _ in got.values()) > 0


def _written(monkeypatch) -> list:
    """What sharing jobs write from now on, as (label, table)."""
    tables, write = [], sharing.materialize
    monkeypatch.setattr(sharing, "materialize", lambda df, label: tables.append((label, out := write(df, label))) or out)
    return tables


def test_links_get_fewer_in_every_round(spark, monkeypatch):
    tables = _written(monkeypatch)
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert sharing.connected_groups(links).groupBy("grp").count().collect()[0]["count"] == 301
    sizes = [df.count() for label, df in tables if label == "links"]
    assert sizes[0] == 300 and sizes[-1] == 0 and sizes == sorted(sizes, reverse=True) and sizes[4] < 100


def test_search_rounds_handle_numbers_alone(spark, monkeypatch):
    tables = _written(monkeypatch)
    cat = load_rows(spark, {"montaggi": [_mount("a", "v1", "rw-", "edge-gateway"), _mount("b", "v1", "r--")]})
    assert sharing.compromise_reach(cat).count() == 2
    rounds = [df for label, df in tables if label in ("reached", "volumes")]
    assert rounds and not any(kind == "string" for df in rounds for _, kind in df.dtypes)
