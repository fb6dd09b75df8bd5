"""Version chains of deployments: roots, depths, tips, cycles and transitive rejection.

Each deployment may name its previous version. Chains cross environments, can be hundreds of
links deep and, in dirty data, fork or loop. Following links one join per hop would take as
many rounds as the deepest chain, so every walk here uses pointer doubling: in round r each
deployment jumps to the ancestor its current ancestor had reached, so a chain of depth d is
resolved in about log2(d) joins. Each round is written to the shared checkpoint folder, which
keeps plans short and lets a lost executor recompute only the last round.

Once a round finishes no further walk, the walks still open lie on a cycle or lead into one.
Walks that need the whole reachable set (cycle detection, rejection) then keep doubling, over
those rows alone, until the number of steps taken reaches the number of open walks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import left_join
from clusterlens.schema import DEPLOYMENT_KEY, PREVIOUS_VERSION
from clusterlens.session import materialize

KEY = ["kn", "ka"]
PTR = ["an", "aa"]


def version_nodes(cat: Catalog) -> DataFrame:
    """One row per deployment key: kn, ka, esito and its usable link pn, pa (NULL when none).

    A link is usable when both previous-version columns are set and name an existing
    deployment. Rows sharing a key are copies; should they differ, the greatest row wins, so
    the result never depends on partitioning.
    """
    pn, pa = PREVIOUS_VERSION
    rows = cat["deployments"].select(
        F.col("nome").alias("kn"),
        F.col("ambiente").alias("ka"),
        F.struct(F.col(pn).alias("pn"), F.col(pa).alias("pa"), F.col("esito").alias("esito")).alias("_r"),
    )
    nodes = rows.where(F.col("kn").isNotNull() & F.col("ka").isNotNull()).groupBy(*KEY).agg(F.max("_r").alias("_r"))
    nodes = nodes.select(*KEY, "_r.pn", "_r.pa", "_r.esito")
    parents = nodes.select(F.col("kn").alias("pn"), F.col("ka").alias("pa"), F.lit(True).alias("_exists"))
    linked = left_join(nodes, parents, ["pn", "pa"])
    usable = F.col("_exists").isNotNull()
    return linked.select(
        *KEY,
        "esito",
        F.when(usable, F.col("pn")).alias("pn"),
        F.when(usable, F.col("pa")).alias("pa"),
        F.col("pn").alias("named_pn"),
        F.col("pa").alias("named_pa"),
    )


def _walk(
    start: DataFrame,
    acc: list[str],
    combine: Callable[[str], Column],
    whole_reachable_set: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Pointer doubling over (kn, ka, an, aa, *acc); (an, aa) NULL means the walk has ended.

    `combine(c)` merges the accumulator column `c` of a row with `t_c`, the accumulator of the
    row it points to, and must be associative. Returns the rows whose walk ended and, when
    `whole_reachable_set` is set, the cycle-bound rows after at least as many steps as there
    are such rows (otherwise None).
    """
    state = materialize(start, "walk")
    active = state.where(F.col("an").isNotNull()).count()
    steps = 1
    finished: DataFrame | None = None
    stalled_at: int | None = None
    while active > 0:
        if stalled_at is not None and steps >= stalled_at:
            break
        look = state.select(
            F.col("kn").alias("an"),
            F.col("ka").alias("aa"),
            F.col("an").alias("t_an"),
            F.col("aa").alias("t_aa"),
            *[F.col(c).alias(f"t_{c}") for c in acc],
        )
        moving = state.where(F.col("an").isNotNull()).join(look, PTR)
        stepped = moving.select(
            *KEY, F.col("t_an").alias("an"), F.col("t_aa").alias("aa"), *[combine(c).alias(c) for c in acc]
        )
        if stalled_at is None:
            stepped = state.where(F.col("an").isNull()).unionByName(stepped)
        state = materialize(stepped, "walk")
        steps *= 2
        now_active = state.where(F.col("an").isNotNull()).count()
        if stalled_at is None and now_active == active:
            # No walk ended in this round, so none ever will: the open ones are cycle-bound.
            finished = materialize(state.where(F.col("an").isNull()), "walk-done")
            if not whole_reachable_set:
                return finished, None
            stalled_at = now_active
            state = materialize(state.where(F.col("an").isNotNull()), "walk")
        active = now_active
    if finished is None:
        finished = state.where(F.col("an").isNull())
        open_rows = state.where(F.col("an").isNotNull())
    else:
        open_rows = state
    return finished, (open_rows if whole_reachable_set else None)


def deployment_history(cat: Catalog) -> DataFrame:
    """Each deployment's chain root and its distance from it; NULL for cycle-bound deployments."""
    nodes = version_nodes(cat)
    start = nodes.select(
        *KEY,
        F.col("pn").alias("an"),
        F.col("pa").alias("aa"),
        F.lit(1).cast("long").alias("hops"),
        F.struct(F.col("kn").alias("n"), F.col("ka").alias("a")).alias("last"),
    )

    def combine(c: str) -> Column:
        return F.col("hops") + F.col("t_hops") if c == "hops" else F.col("t_last")

    finished, _ = _walk(start, ["hops", "last"], combine, whole_reachable_set=False)
    resolved = finished.select(
        *KEY,
        F.col("last.n").alias("root_nome"),
        F.col("last.a").alias("root_ambiente"),
        (F.col("hops") - 1).cast("int").alias("depth"),
    )
    return nodes.select(*KEY).join(resolved, KEY, "left").select(
        F.col("kn").alias("nome"), F.col("ka").alias("ambiente"), "root_nome", "root_ambiente", "depth"
    )


def audit_version_cycles(cat: Catalog) -> DataFrame:
    """Deployments that are their own ancestor, with the number of deployments on their cycle.

    After the walk has taken at least as many steps as there are cycle-bound deployments, every
    open walk stands on a cycle and the smallest key seen along it identifies that cycle.
    """
    nodes = version_nodes(cat)
    start = nodes.select(
        *KEY,
        F.col("pn").alias("an"),
        F.col("pa").alias("aa"),
        F.struct(F.col("kn").alias("n"), F.col("ka").alias("a")).alias("low"),
    )
    _, open_rows = _walk(start, ["low"], lambda c: F.least(F.col("low"), F.col("t_low")), whole_reachable_set=True)
    on_cycle = open_rows.select(F.col("an").alias("kn"), F.col("aa").alias("ka")).distinct()
    members = open_rows.join(on_cycle, KEY).select(*KEY, "low")
    sizes = members.groupBy("low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(sizes, "low").select(
        F.col("kn").alias("nome"), F.col("ka").alias("ambiente"), "cycle_length"
    )


def version_chain_summary(cat: Catalog) -> DataFrame:
    """Per chain root: deployments, deepest depth, environments reached and failed deployments."""
    history = deployment_history(cat).where(F.col("root_nome").isNotNull())
    outcomes = version_nodes(cat).select(F.col("kn").alias("nome"), F.col("ka").alias("ambiente"), "esito")
    return (
        history.join(outcomes, list(DEPLOYMENT_KEY))
        .groupBy("root_nome", "root_ambiente")
        .agg(
            F.count(F.lit(1)).alias("deployments"),
            F.max("depth").alias("max_depth"),
            F.countDistinct("ambiente").alias("environments"),
            F.count_if(F.col("esito") == "failed").alias("failed"),
        )
    )


def version_tips(cat: Catalog) -> DataFrame:
    """Deployments no other deployment names as its previous version, with their chain position."""
    pn, pa = PREVIOUS_VERSION
    named = (
        cat["deployments"]
        .where(F.col(pn).isNotNull() & F.col(pa).isNotNull())
        .select(F.col(pn).alias("nome"), F.col(pa).alias("ambiente"))
        .distinct()
    )
    nodes = version_nodes(cat).select(F.col("kn").alias("nome"), F.col("ka").alias("ambiente"), "esito")
    tips = nodes.join(named, list(DEPLOYMENT_KEY), "left_anti")
    return tips.join(deployment_history(cat), list(DEPLOYMENT_KEY), "left").select(
        "nome", "ambiente", "esito", "root_nome", "root_ambiente", "depth"
    )


def rejected_with_ancestors(nodes: DataFrame, bad: str) -> DataFrame:
    """(kn, ka, bad_path): whether the deployment or any deployment it descends from is `bad`.

    `nodes` carries kn, ka, pn, pa and a boolean column `bad`. Cycles are walked in full, so a
    cycle containing a bad deployment rejects every member and every descendant.
    """
    start = nodes.select(*KEY, F.col("pn").alias("an"), F.col("pa").alias("aa"), F.col(bad).alias("bad_path"))
    finished, open_rows = _walk(
        start, ["bad_path"], lambda c: F.col("bad_path") | F.col("t_bad_path"), whole_reachable_set=True
    )
    parts = [finished.select(*KEY, "bad_path")]
    if open_rows is not None:
        parts.append(open_rows.select(*KEY, "bad_path"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rollback_targets(cat: Catalog) -> DataFrame:
    """For every failed deployment its nearest earlier version that succeeded in the same environment.

    What to look for depends on where a walk starts, so each step remembers the nearest success of every
    environment it passed; joining two steps keeps the nearer one of each. The list stays as short as the
    list of environments, and deployments of all environments share one walk.
    """
    nodes = version_nodes(cat)
    success = F.struct(F.col("ka").alias("env"), F.lit(0).cast("long").alias("back"), F.col("kn").alias("nome"))
    start = nodes.select(
        *KEY,
        F.col("pn").alias("an"),
        F.col("pa").alias("aa"),
        F.lit(1).cast("long").alias("hops"),
        F.when(F.col("esito") == "success", F.array(success)).otherwise(F.array().cast("array<struct<env:string,back:bigint,nome:string>>")).alias("found"),
    )

    def combine(c: str) -> Column:
        if c == "hops":
            return F.col("hops") + F.col("t_hops")
        return F.expr(
            "concat(found, transform(filter(t_found, x -> NOT exists(found, y -> y.env = x.env)),"
            " x -> named_struct('env', x.env, 'back', x.back + hops, 'nome', x.nome)))"
        )

    finished, cyclic = _walk(start, ["hops", "found"], combine, whole_reachable_set=True)
    walked = finished if cyclic is None else finished.unionByName(cyclic)
    target = F.filter("found", lambda x: x["env"] == F.col("ka"))
    failed = nodes.where(F.col("esito") == "failed").select(*KEY)
    return failed.join(walked.select(*KEY, F.get(target, F.lit(0)).alias("t")), KEY).select(
        F.col("kn").alias("nome"), F.col("ka").alias("ambiente"), F.col("t.nome").alias("target_nome"), F.col("t.back").cast("int").alias("versions_back")
    )


def live_releases(cat: Catalog) -> DataFrame:
    """Per chain and environment the newest success, its services, and how many newer versions there are.

    How many deployments lie deeper follows from the chain's counts per depth.
    """
    chain = ["root_nome", "root_ambiente"]
    history = materialize(deployment_history(cat).where(F.col("root_nome").isNotNull()), "history")
    outcomes = version_nodes(cat).where(F.col("esito") == "success").select(F.col("kn").alias("nome"), F.col("ka").alias("ambiente"))
    succeeded = history.join(outcomes, list(DEPLOYMENT_KEY))
    newest = succeeded.groupBy(*chain, "ambiente").agg(F.max("depth").alias("depth"))
    deeper = Window.partitionBy(*chain).orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    depths = history.groupBy(*chain, "depth").agg(F.count("*").alias("n"))
    depths = depths.select(*chain, "depth", F.coalesce(F.sum("n").over(deeper), F.lit(0)).alias("newer"))
    live = succeeded.join(newest, [*chain, "ambiente", "depth"]).join(depths, [*chain, "depth"])
    members = cat["servizi_deployed"].where("nome_servizio IS NOT NULL").groupBy(
        F.col("nome_deployment").alias("nome"), F.col("ambiente_deployment").alias("ambiente")
    ).agg(F.array_sort(F.collect_set("nome_servizio")).alias("services"))
    services = F.coalesce("services", F.array().cast("array<string>")).alias("services")
    return live.join(members, list(DEPLOYMENT_KEY), "left").select(*DEPLOYMENT_KEY, *chain, "newer", services)


def version_changes(cat: Catalog) -> DataFrame:
    """Services that each deployment added and dropped against its previous version, and how many it kept."""
    members = cat["servizi_deployed"].where("nome_servizio IS NOT NULL").groupBy(
        F.col("nome_deployment").alias("kn"), F.col("ambiente_deployment").alias("ka")
    ).agg(F.collect_set("nome_servizio").alias("now"))
    links = version_nodes(cat).where(F.col("pn").isNotNull()).select(*KEY, "pn", "pa")
    both = links.join(members, KEY, "left").join(members.toDF("pn", "pa", "before"), ["pn", "pa"], "left")
    none = F.array().cast("array<string>")
    both = both.withColumns({"now": F.coalesce("now", none), "before": F.coalesce("before", none)})
    return both.select(
        F.col("kn").alias("nome"),
        F.col("ka").alias("ambiente"),
        F.array_sort(F.array_except("now", "before")).alias("added"),
        F.array_sort(F.array_except("before", "now")).alias("removed"),
        F.size(F.array_intersect("now", "before")).cast("long").alias("kept"),
    )


DEPLOYMENT_HISTORY_SQL = """
WITH RECURSIVE nodes AS (
  SELECT d.nome, d.ambiente,
         CASE WHEN p.nome IS NOT NULL THEN d.nome_versione_precedente END AS pn,
         CASE WHEN p.nome IS NOT NULL THEN d.ambiente_versione_precedente END AS pa
  FROM (SELECT DISTINCT nome, ambiente, nome_versione_precedente, ambiente_versione_precedente FROM deployments) d
  LEFT JOIN (SELECT DISTINCT nome, ambiente FROM deployments) p
    ON p.nome = d.nome_versione_precedente AND p.ambiente = d.ambiente_versione_precedente
),
walk(nome, ambiente, cn, ca, pn, pa, depth) AS (
  SELECT nome, ambiente, nome, ambiente, pn, pa, 0 FROM nodes
  UNION ALL
  SELECT w.nome, w.ambiente, n.nome, n.ambiente, n.pn, n.pa, w.depth + 1
  FROM walk w JOIN nodes n ON n.nome = w.pn AND n.ambiente = w.pa
  WHERE w.depth < (SELECT COUNT(*) FROM nodes)
)
SELECT n.nome, n.ambiente, r.cn AS root_nome, r.ca AS root_ambiente, CAST(r.depth AS INTEGER) AS depth
FROM nodes n LEFT JOIN (SELECT * FROM walk WHERE pn IS NULL) r ON r.nome = n.nome AND r.ambiente = n.ambiente
"""

AUDIT_VERSION_CYCLES_SQL = DEPLOYMENT_HISTORY_SQL.split("SELECT n.nome, n.ambiente, r.cn")[0] + """
SELECT nome, ambiente, CAST(MIN(depth) AS INTEGER) AS cycle_length FROM walk
WHERE depth > 0 AND cn = nome AND ca = ambiente GROUP BY nome, ambiente
"""

VERSION_CHAIN_SUMMARY_SQL = f"""
WITH h AS ({DEPLOYMENT_HISTORY_SQL}),
     d AS (SELECT DISTINCT nome, ambiente, esito FROM deployments)
SELECT h.root_nome, h.root_ambiente, COUNT(*) AS deployments, MAX(h.depth) AS max_depth,
       COUNT(DISTINCT h.ambiente) AS environments, COUNT(*) FILTER (WHERE d.esito = 'failed') AS failed
FROM h JOIN d USING (nome, ambiente) WHERE h.root_nome IS NOT NULL GROUP BY 1, 2
"""

VERSION_TIPS_SQL = f"""
WITH h AS ({DEPLOYMENT_HISTORY_SQL})
SELECT d.nome, d.ambiente, d.esito, h.root_nome, h.root_ambiente, h.depth
FROM (SELECT DISTINCT nome, ambiente, esito FROM deployments) d
LEFT JOIN h USING (nome, ambiente)
WHERE NOT EXISTS (SELECT 1 FROM deployments s WHERE s.nome_versione_precedente = d.nome
                  AND s.ambiente_versione_precedente = d.ambiente)
"""

ROLLBACK_TARGETS_SQL = f"""
WITH w AS ({DEPLOYMENT_HISTORY_SQL.split("SELECT n.nome, n.ambiente, r.cn")[0]}
  SELECT w.nome, w.ambiente, w.cn, w.depth FROM walk w
  JOIN (SELECT DISTINCT nome, ambiente, esito FROM deployments) t ON t.nome = w.cn AND t.ambiente = w.ca
  WHERE t.esito = 'success' AND w.ca = w.ambiente AND w.depth > 0)
SELECT d.nome, d.ambiente, arg_min(w.cn, w.depth) AS target_nome, CAST(min(w.depth) AS INTEGER) AS versions_back
FROM (SELECT DISTINCT nome, ambiente FROM deployments WHERE esito = 'failed') d
LEFT JOIN w ON w.nome = d.nome AND w.ambiente = d.ambiente GROUP BY 1, 2
"""

VERSION_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT nome, ambiente, nome_versione_precedente AS pn, ambiente_versione_precedente AS pa FROM deployments),
     m AS (SELECT DISTINCT nome_deployment AS n, ambiente_deployment AS a, nome_servizio AS s FROM servizi_deployed),
     l AS (SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM deployments p WHERE p.nome = d.pn AND p.ambiente = d.pa)),
     u AS (SELECT l.nome, l.ambiente, m.s, 1 AS now, 0 AS before FROM l JOIN m ON m.n = l.nome AND m.a = l.ambiente
           UNION ALL SELECT l.nome, l.ambiente, m.s, 0, 1 FROM l JOIN m ON m.n = l.pn AND m.a = l.pa),
     g AS (SELECT nome, ambiente, s, max(now) AS now, max(before) AS before FROM u GROUP BY 1, 2, 3)
SELECT l.nome, l.ambiente, coalesce(list(s ORDER BY s) FILTER (WHERE before = 0), []) AS added,
       coalesce(list(s ORDER BY s) FILTER (WHERE now = 0), []) AS removed, count(*) FILTER (WHERE now = 1 AND before = 1) AS kept
FROM l LEFT JOIN g ON g.nome = l.nome AND g.ambiente = l.ambiente GROUP BY 1, 2
"""

LIVE_RELEASES_SQL = f"""
WITH h AS ({DEPLOYMENT_HISTORY_SQL}),
     s AS (SELECT h.* FROM h JOIN (SELECT DISTINCT nome, ambiente FROM deployments WHERE esito = 'success') d USING (nome, ambiente)
           WHERE root_nome IS NOT NULL),
     l AS (SELECT *, max(depth) OVER (PARTITION BY root_nome, root_ambiente, ambiente) AS top FROM s)
SELECT l.nome, l.ambiente, l.root_nome, l.root_ambiente,
       (SELECT count(*) FROM h WHERE h.root_nome = l.root_nome AND h.root_ambiente = l.root_ambiente AND h.depth > l.depth) AS newer,
       coalesce((SELECT list(DISTINCT nome_servizio ORDER BY nome_servizio) FROM servizi_deployed
                 WHERE nome_deployment = l.nome AND ambiente_deployment = l.ambiente), []) AS services
FROM l WHERE depth = top
"""
