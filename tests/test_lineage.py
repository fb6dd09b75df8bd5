"""Version chains against a plain-Python walk, on shapes the exported data can take."""

from __future__ import annotations

from clusterlens.operators import lineage
from clusterlens.operators.changes import register_deployments
from clusterlens.sources.rows import load_rows


def _dep(name, env="test", prev=None, outcome="success", size=1):
    return {
        "nome": name,
        "ambiente": env,
        "esito": outcome,
        "num_servizi": size,
        "username_developer": "dev",
        "nome_versione_precedente": prev[0] if prev else None,
        "ambiente_versione_precedente": prev[1] if prev else None,
    }


def shapes():
    rows = []
    # a chain of 150 versions crossing environments
    envs = ["sviluppo", "test", "produzione"]
    for i in range(150):
        rows.append(_dep(f"app-{i}", envs[i % 3], (f"app-{i - 1}", envs[(i - 1) % 3]) if i else None))
    rows.append(_dep("self", prev=("self", "test")))  # self-loop
    rows += [_dep("two-a", prev=("two-b", "test")), _dep("two-b", prev=("two-a", "test"))]
    rows += [_dep(f"four-{i}", prev=(f"four-{(i + 1) % 4}", "test")) for i in range(4)]
    rows += [_dep("tail-0", prev=("four-2", "test")), _dep("tail-1", prev=("tail-0", "test"))]
    rows += [_dep("fork-root"), _dep("fork-a", prev=("fork-root", "test")), _dep("fork-b", prev=("fork-root", "test"))]
    rows.append(_dep("dangling", prev=("never-exported", "test")))
    rows.append(_dep("half", prev=("app-3", None)))
    rows.append(_dep("same-name", env="produzione", prev=("same-name", "sviluppo")))
    rows.append(_dep("same-name", env="sviluppo"))
    return rows


def brute_history(rows):
    keys = {(r["nome"], r["ambiente"]) for r in rows}
    parent = {}
    for r in rows:
        p = (r["nome_versione_precedente"], r["ambiente_versione_precedente"])
        parent[(r["nome"], r["ambiente"])] = p if None not in p and p in keys else None
    out = {}
    for k in keys:
        seen, cur, depth = set(), k, 0
        while parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[k] = (cur, depth) if parent[cur] is None else (None, None)
    return out, parent


def test_history_matches_a_direct_walk(spark):
    rows = shapes()
    expected, _ = brute_history(rows)
    got = {
        (r.nome, r.ambiente): ((r.root_nome, r.root_ambiente) if r.root_nome else None, r.depth)
        for r in lineage.deployment_history(load_rows(spark, {"deployments": rows})).collect()
    }
    assert got == expected
    assert got[("app-149", "produzione")] == (("app-0", "sviluppo"), 149)


def test_cycles_are_found_with_their_length(spark):
    rows = shapes()
    got = {(r.nome, r.ambiente): r.cycle_length for r in lineage.audit_version_cycles(load_rows(spark, {"deployments": rows})).collect()}
    expected = {("self", "test"): 1, ("two-a", "test"): 2, ("two-b", "test"): 2}
    expected.update({(f"four-{i}", "test"): 4 for i in range(4)})
    assert got == expected


def test_tips_and_chain_summary(spark):
    cat = load_rows(spark, {"deployments": shapes()})
    tips = {(r.nome, r.ambiente): r.depth for r in lineage.version_tips(cat).collect()}
    assert tips[("app-149", "produzione")] == 149
    assert tips[("fork-a", "test")] == 1 and tips[("fork-b", "test")] == 1
    assert tips[("tail-1", "test")] is None
    assert ("fork-root", "test") not in tips
    summary = {(r.root_nome, r.root_ambiente): r for r in lineage.version_chain_summary(cat).collect()}
    app = summary[("app-0", "sviluppo")]
    assert (app.deployments, app.max_depth, app.environments) == (150, 149, 3)  # the half link is its own root
    assert summary[("half", "test")].deployments == 1
    assert summary[("fork-root", "test")].deployments == 3


def test_registration_rejects_descendants_of_rejected_deployments(spark):
    rows = [
        _dep("a"),
        _dep("b", prev=("a", "test")),
        _dep("c", prev=("b", "test")),  # b is empty, so c is rejected through it
        _dep("d", prev=("missing", "test")),
        _dep("e", prev=("d", "test")),
        _dep("loop-1", prev=("loop-2", "test")),
        _dep("loop-2", prev=("loop-1", "test")),
        _dep("bad-loop-1", prev=("bad-loop-2", "test")),
        _dep("bad-loop-2", prev=("bad-loop-1", "test")),
        _dep("into-bad", prev=("bad-loop-1", "test")),
    ]
    services = [{"nome": "s", "num_repliche": 1, "username_developer": "dev"}]
    members = [
        {"nome_servizio": s, "nome_deployment": d, "ambiente_deployment": "test"}
        for d, s in [("a", "s"), ("a", "s"), ("a", "unknown"), ("c", "s"), ("d", "s"), ("e", "s"),
                     ("loop-1", "s"), ("loop-2", "s"), ("bad-loop-1", "s"), ("into-bad", "s")]
    ]
    cat = load_rows(spark, {"deployments": rows, "servizi": services, "servizi_deployed": members})
    got = {r.nome: (r.accepted, r.reason, r.num_servizi) for r in register_deployments(cat).report.collect()}
    assert got == {
        "a": (True, None, 1),
        "b": (False, "empty", None),
        "c": (False, "previous_rejected", None),
        "d": (False, "unknown_previous", None),
        "e": (False, "previous_rejected", None),
        "loop-1": (True, None, 1),
        "loop-2": (True, None, 1),
        "bad-loop-1": (False, "previous_rejected", None),
        "bad-loop-2": (False, "empty", None),
        "into-bad": (False, "previous_rejected", None),
    }
