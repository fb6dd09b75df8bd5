"""Set-based changes: bulk inserts, deletes with their cascades, and bulk application of the feed.

The store these tables come from applies its rules row by row. Here each change is one
whole-table job: the batch is validated with joins, keys are matched with semi- and anti-joins,
and the result is a new set of tables; the input tables are never modified. Every function
returns a `Change`, the report the job answers with plus the tables to be written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import any_null, first_by_order, key_array, left_join, normalized_op
from clusterlens.operators.lineage import rejected_with_ancestors
from clusterlens.schema import PREVIOUS_VERSION, TABLES


@dataclass
class Change:
    """What a change answers with, the tables it writes, and intermediates it keeps in memory
    because several outputs read them (released once the outputs are written)."""

    report: DataFrame
    tables: dict[str, DataFrame]
    kept: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()


def _keep(df: DataFrame, kept: list[DataFrame]) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.append(df)
    return df


def _marked(df: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """Distinct values of `cols`, each with a TRUE `flag`, for membership tests by left join."""
    return df.select(*cols).distinct().withColumn(flag, F.lit(True))


def _dedupe_events(feed: DataFrame) -> DataFrame:
    """One row per change_id. Redelivered events are identical copies; should two rows ever
    differ, the greatest wins, so the outcome does not depend on arrival or partitioning."""
    cols = [c for c in feed.columns if c != "change_id"]
    best = feed.groupBy("change_id").agg(F.max(F.struct(*cols)).alias("_e"))
    return best.select("change_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def container_events(cat: Catalog) -> DataFrame:
    """The change feed, once per change_id, with op trimmed and lower-cased and unknown ops dropped."""
    events = _dedupe_events(cat["container_changes"]).withColumn("op", normalized_op())
    return events.where(F.col("op").isin("add", "update", "remove"))


CONTAINER_COLUMNS = TABLES["containers"].column_names
CKEY = ["nome", "nome_servizio"]


# Reason given when a row names a parent that does not exist, per parent table.
UNKNOWN_PARENT = {
    "developers": "unknown_developer",
    "servizi": "unknown_service",
    "deployments": "unknown_deployment",
    "nodi": "unknown_node",
    "containers": "unknown_container",
    "volumi_distribuiti": "unknown_volume",
}


def append_rows(cat: Catalog, table: str, batch: DataFrame, order_by: list[str], ids: list[str] | None = None) -> Change:
    """Insert a batch into one table, skipping invalid or clashing rows and saying why.

    Reasons, first that applies: 'null' (a required column is NULL), 'check' (a CHECK fails),
    'too_long' (a string over its declared length), 'unknown_<parent>' for each declared
    reference, in declaration order, whose parent row is missing, and 'duplicate_key' (the key
    is already stored, or an earlier valid row of the batch has it; earlier by `order_by`).
    Validity is settled before keys are compared, so an invalid row never hides a valid one.
    Self-references (version links) are left to `register_deployments`, which resolves them
    transitively. `ids` are extra batch columns carried into the report (default `order_by`).
    """
    from clusterlens.operators.audits import CHECK_RULES, declared_length
    from clusterlens.schema import REFERENCES

    spec = TABLES[table]
    key = list(spec.key)
    carry = list(ids if ids is not None else order_by)
    rows = batch
    reasons = [(any_null(spec.required), "null")]
    check = F.lit(False)
    for t, column, fails in CHECK_RULES:
        if t == table:
            check = check | F.coalesce(fails(F.col(column)), F.lit(False))
    reasons.append((check, "check"))
    too_long = F.lit(False)
    for c in spec.columns:
        if c.limit is not None:
            too_long = too_long | F.coalesce(declared_length(c) > c.limit, F.lit(False))
    reasons.append((too_long, "too_long"))
    for i, ref in enumerate(r for r in REFERENCES if r.child == table and r.parent != table):
        flag = f"_parent{i}"
        parent = cat[ref.parent].select(
            *[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.child_cols, strict=True)]
        )
        rows = rows.join(_marked(parent, list(ref.child_cols), flag), list(ref.child_cols), "left")
        missing = F.col(flag).isNull()
        for c in ref.child_cols:
            missing = missing & F.col(c).isNotNull()
        reasons.append((missing, UNKNOWN_PARENT.get(ref.parent, f"unknown_{ref.parent}")))
    pre = None
    for cond, why in reasons:
        pre = F.when(cond, why) if pre is None else pre.when(cond, why)
    rows = rows.withColumn("_pre", pre)
    kept: list[DataFrame] = []
    first = first_by_order(rows.where(F.col("_pre").isNull()), key, order_by, [], earliest=True).select(
        *key, F.struct(*[F.col(c) for c in order_by]).alias("_first")
    )
    existing = _marked(cat[table], key, "_exists")
    decided = rows.join(first, key, "left").join(existing, key, "left")
    later = F.struct(*[F.col(c) for c in order_by]) != F.col("_first")
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_exists").isNotNull() | later, "duplicate_key"))
    decided = _keep(decided.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()), kept)
    report = decided.select(*[c for c in carry if c not in key], *key, "accepted", "reason")
    accepted = decided.where("accepted").select(*spec.column_names)
    rejected = decided.where(~F.col("accepted")).select(*batch.columns, "reason")
    return Change(
        report, {table: cat[table].unionByName(accepted), "rejected": rejected, "report": report}, kept
    )


def append_containers(cat: Catalog) -> Change:
    """Insert the containers announced by add events, rejecting invalid or clashing rows with a reason.

    The batch is the feed's add events, once per change_id; rows are validated and de-duplicated
    by `append_rows`, earliest (seq, changed_at, change_id) first. Reasons: null, too_long,
    unknown_service, unknown_node, duplicate_key.
    """
    batch = _dedupe_events(cat["container_changes"].where(normalized_op() == "add"))
    change = append_rows(cat, "containers", batch, ["seq", "changed_at", "change_id"], ids=["change_id"])
    report = change.report.select("change_id", "nome", "nome_servizio", "accepted", "reason")
    change.report = report
    change.tables["report"] = report
    return change


def delete_blockers(cat: Catalog, parent: str = "nodi", keys: DataFrame | None = None) -> DataFrame:
    """Rows that forbid deleting the chosen parents (RESTRICT): containers on a node, or a
    developer's services and deployments. `keys` has one column, `key`; by default the nodes
    whose state is exactly Down."""
    if parent == "nodi":
        if keys is None:
            keys = cat["nodi"].where(F.col("stato") == "Down").select(F.col("hostname").alias("key"))
        children = [("containers", "hostname_nodo", ["nome", "nome_servizio"])]
    elif parent == "developers":
        if keys is None:
            keys = cat["developers"].select(F.col("username").alias("key"))
        children = [("servizi", "username_developer", ["nome"]), ("deployments", "username_developer", ["nome", "ambiente"])]
    else:
        raise ValueError("parent must be 'nodi' or 'developers'")
    chosen = keys.select(F.col("key").alias("parent_key")).where(F.col("parent_key").isNotNull()).distinct()
    parts = []
    for table, fk, key in children:
        rows = cat[table].select(
            F.col(fk).alias("parent_key"), F.lit(table).alias("child_table"), key_array(*key).alias("child_key")
        )
        parts.append(rows.join(chosen, "parent_key", "left_semi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


class DeleteBlocked(RuntimeError):
    """A RESTRICT reference forbids a delete; `blockers` lists the child rows in the way."""

    def __init__(self, blockers: DataFrame, count: int):
        super().__init__(f"{count} row(s) forbid the delete")
        self.blockers = blockers


def detach_versions(cat: Catalog, keys: DataFrame) -> Catalog:
    """SET NULL: clear both previous-version columns of deployments naming a deleted deployment.

    `keys` has columns nome, ambiente. Chains split and are not re-linked; half-NULL links name
    nothing and stay as they are.
    """
    pn, pa = PREVIOUS_VERSION
    d = cat["deployments"]
    hit = keys.select(F.col("nome").alias(pn), F.col("ambiente").alias(pa)).distinct().withColumn("_hit", F.lit(True))
    marked = left_join(d, hit, [pn, pa])
    cleared = marked.select(
        *[F.when(F.col("_hit").isNull(), F.col(c)).alias(c) if c in (pn, pa) else F.col(c) for c in d.columns]
    )
    return cat.replace(deployments=cleared)


def _dependants(table: str):
    """(child table, child columns, parent columns, kind filter, rule) of every reference to `table`."""
    from clusterlens.schema import REFERENCES, VOLUME_KINDS

    out = [
        (r.child, list(r.child_cols), list(r.parent_cols), None, r.on_delete)
        for r in REFERENCES
        if r.parent == table and r.child != table
    ]
    for kind, volumes in VOLUME_KINDS.items():
        if volumes == table:
            out.append(("montaggi", ["nome_volume"], ["nome"], kind, "CASCADE"))
    return out


def delete_cascade(cat: Catalog, table: str, keys: DataFrame) -> Catalog:
    """Delete rows by key together with every row that depends on them (CASCADE).

    The deletion is followed through the declared references, parents first: each table's
    doomed rows are found with a semi-join on the keys deleted from its parent, and removed with
    an anti-join. Version links naming a deleted deployment are cleared (SET NULL). If any row
    under a RESTRICT reference names a doomed row, nothing is deleted and DeleteBlocked is
    raised with those rows. Stored counters are left as they are.
    """
    doomed: dict[str, DataFrame] = {}
    frontier = [(table, keys.select(*TABLES[table].key).distinct())]
    blockers = []
    while frontier:
        t, gone = frontier.pop(0)
        doomed[t] = gone if t not in doomed else doomed[t].unionByName(gone).distinct()
        for child, child_cols, parent_cols, kind, rule in _dependants(t):
            rows = cat[child] if kind is None else cat[child].where(F.col("tipo_volume") == kind)
            named = gone.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols, strict=True)])
            hit = rows.join(named, child_cols, "left_semi")
            if rule == "RESTRICT":
                blockers.append(
                    hit.select(
                        F.lit(t).alias("parent_table"),
                        F.lit(child).alias("child_table"),
                        key_array(*TABLES[child].key).alias("child_key"),
                    )
                )
            elif rule == "CASCADE":
                frontier.append((child, hit.select(*TABLES[child].key).distinct()))
    if blockers:
        found = blockers[0]
        for b in blockers[1:]:
            found = found.unionByName(b)
        n = found.count()
        if n:
            raise DeleteBlocked(found, n)
    out = cat
    for t, gone in doomed.items():
        out = out.replace(**{t: out[t].join(gone, list(TABLES[t].key), "left_anti")})
    if "deployments" in doomed:
        out = detach_versions(out, doomed["deployments"])
    return out


def delete_services_cascade(cat: Catalog, services: DataFrame | None = None) -> Change:
    """Delete services with their containers, those containers' mounts and their memberships.

    `services` has one column, `nome`; by default the services whose stored replica count is 0.
    Stored counters are left as they are. The report holds rows before and after per table.
    """
    if services is None:
        services = cat["servizi"].where(F.col("num_repliche") == 0).select("nome")
    gone = services.select(F.col("nome").alias("_svc")).where(F.col("_svc").isNotNull()).distinct()
    targets = {
        "servizi": "nome",
        "containers": "nome_servizio",
        "montaggi": "container_nome_servizio",
        "servizi_deployed": "nome_servizio",
    }
    tables = {
        t: cat[t].join(gone, cat[t][col] == gone["_svc"], "left_anti") for t, col in targets.items()
    }
    before = [
        cat[t].groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("rows_before"))
        for t in targets
    ]
    report = before[0]
    for b in before[1:]:
        report = report.unionByName(b)
    return Change(report, tables)


def delete_deployments_detach(cat: Catalog, keys: DataFrame | None = None) -> Change:
    """Delete deployments and their memberships, clearing the previous-version link of successors.

    `keys` has columns nome, ambiente; by default deployments with esito exactly 'failed' in
    ambiente exactly 'sviluppo'. Successors are detached, not re-linked; half-NULL links name
    nothing and stay as they are.
    """
    pn, pa = PREVIOUS_VERSION
    d = cat["deployments"]
    if keys is None:
        keys = d.where((F.col("esito") == "failed") & (F.col("ambiente") == "sviluppo")).select("nome", "ambiente")
    gone = keys.where(F.col("nome").isNotNull() & F.col("ambiente").isNotNull()).distinct()
    kept = d.join(gone, ["nome", "ambiente"], "left_anti")
    hit = gone.select(F.col("nome").alias(pn), F.col("ambiente").alias(pa), F.lit(True).alias("_hit"))
    marked = left_join(kept, hit, [pn, pa])
    cleared = marked.select(
        *[F.when(F.col("_hit").isNull(), F.col(c)).alias(c) if c in (pn, pa) else F.col(c) for c in d.columns]
    )
    report = marked.where(F.col("_hit").isNotNull()).select(
        "nome", "ambiente", F.col(pn).alias("old_nome"), F.col(pa).alias("old_ambiente")
    ).distinct()
    members = cat["servizi_deployed"].join(
        gone.select(F.col("nome").alias("nome_deployment"), F.col("ambiente").alias("ambiente_deployment")),
        ["nome_deployment", "ambiente_deployment"],
        "left_anti",
    )
    return Change(report, {"deployments": cleared, "servizi_deployed": members, "report": report})


def decommission_nodes(cat: Catalog, hosts: DataFrame | None = None) -> Change:
    """Remove chosen nodes hosting no container, with their local volumes, those volumes' local
    mounts and the node's allocations. A node with any container is blocked and keeps everything.
    `hosts` has one column, `hostname`; by default the nodes whose state is exactly Down."""
    nodi = cat["nodi"]
    if hosts is None:
        hosts = nodi.where(F.col("stato") == "Down").select("hostname")
    chosen = nodi.select("hostname").distinct().join(hosts.select("hostname").distinct(), "hostname", "left_semi")
    blocking = (
        cat["containers"]
        .select(F.col("hostname_nodo").alias("hostname"), "nome", "nome_servizio")
        .join(chosen, "hostname", "left_semi")
        .distinct()
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("blocking_containers"))
    )
    kept: list[DataFrame] = []
    free = _keep(chosen.join(blocking, "hostname", "left_anti"), kept)
    volumes = (
        cat["volumi_locali"]
        .join(free.select(F.col("hostname").alias("hostname_nodo")), "hostname_nodo", "left_semi")
        .select(F.col("hostname_nodo").alias("hostname"), F.col("nome").alias("nome_volume"))
    )
    local_kind = volumes.select(F.lit("locale").alias("tipo_volume"), "nome_volume").distinct()
    mounts_gone = (
        cat["montaggi"]
        .join(volumes, "nome_volume")
        .where(F.col("tipo_volume") == "locale")
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("local_mounts"))
    )
    allocations = (
        cat["allocazioni_distribuite"]
        .join(free.select(F.col("hostname").alias("hostname_nodo")), "hostname_nodo", "left_semi")
        .groupBy(F.col("hostname_nodo").alias("hostname"))
        .agg(F.count(F.lit(1)).alias("allocations"))
    )
    n_volumes = volumes.groupBy("hostname").agg(F.count(F.lit(1)).alias("local_volumes"))
    zero = F.lit(0).cast("long")
    report = (
        chosen.join(blocking, "hostname", "left")
        .join(n_volumes, "hostname", "left")
        .join(mounts_gone, "hostname", "left")
        .join(allocations, "hostname", "left")
        .select(
            "hostname",
            F.col("blocking_containers").isNull().alias("removed"),
            F.coalesce("blocking_containers", zero).alias("blocking_containers"),
            F.coalesce("local_volumes", zero).alias("local_volumes"),
            F.coalesce("local_mounts", zero).alias("local_mounts"),
            F.coalesce("allocations", zero).alias("allocations"),
        )
    )
    free_host = free.select(F.col("hostname").alias("hostname_nodo"))
    tables = {
        "nodi": nodi.join(free, "hostname", "left_anti"),
        "volumi_locali": cat["volumi_locali"].join(free_host, "hostname_nodo", "left_anti"),
        "montaggi": cat["montaggi"].join(local_kind, ["tipo_volume", "nome_volume"], "left_anti"),
        "allocazioni_distribuite": cat["allocazioni_distribuite"].join(free_host, "hostname_nodo", "left_anti"),
        "report": report,
    }
    return Change(report, tables, kept)


def _present_after(current: DataFrame, deciding: DataFrame) -> DataFrame:
    """Container rows after applying each key's deciding event to the current distinct rows."""
    untouched = current.join(deciding.select(*CKEY), CKEY, "left_anti")
    changed = deciding.where(F.col("op") != "remove").select(*CONTAINER_COLUMNS)
    return untouched.select(*CONTAINER_COLUMNS).unionByName(changed)


def apply_container_changes(cat: Catalog) -> Change:
    """Apply the change feed in bulk, keeping replica counts in step.

    Per container key the deciding event is the greatest (seq, changed_at, change_id), whatever
    the arrival order: a remove deletes every row of the key, an add or update leaves one row
    with the event's state and host. A service that had containers and would be left with none
    has all its events rejected. Touched services get num_repliche set to their distinct
    container count where the counter can hold it.
    """
    kept: list[DataFrame] = []
    events = _keep(container_events(cat), kept)
    deciding = _keep(
        first_by_order(events, CKEY, ["seq", "changed_at", "change_id"], ["op", "stato", "hostname_nodo"]), kept
    )
    current = _keep(cat["containers"].select(*CONTAINER_COLUMNS).distinct(), kept)
    tentative = _present_after(current, deciding)

    def names_per_service(df: DataFrame, alias: str) -> DataFrame:
        return df.select("nome_servizio", "nome").distinct().groupBy("nome_servizio").agg(F.count(F.lit(1)).alias(alias))

    before = names_per_service(current, "_before")
    after = names_per_service(tentative, "_after")
    emptied = (
        before.join(after, "nome_servizio", "left")
        .where((F.col("_before") > 0) & F.col("_after").isNull())
        .select("nome_servizio")
    )
    emptied = _keep(emptied, kept)
    applied = deciding.join(emptied, "nome_servizio", "left_anti")
    result = _keep(_present_after(current, applied).distinct(), kept)
    rejected = events.join(emptied, "nome_servizio", "left_semi")
    touched = applied.select(F.col("nome_servizio").alias("nome")).distinct().withColumn("_touched", F.lit(True))
    live = (
        result.select("nome_servizio", "nome")
        .distinct()
        .groupBy(F.col("nome_servizio").alias("nome"))
        .agg(F.count(F.lit(1)).alias("_live"))
    )
    servizi = cat["servizi"].join(touched, "nome", "left").join(live, "nome", "left")
    # The export keeps counters in 16 bits; a busy service outgrows them, so they are written wider.
    stored = F.when(F.col("_touched"), F.coalesce("_live", F.lit(0))).otherwise(F.col("num_repliche")).cast("int")
    servizi = servizi.select(
        *[
            stored.alias(c) if c == "num_repliche" else F.col(c)
            for c in cat["servizi"].columns
        ]
    )
    return Change(result, {"containers": result, "servizi": servizi, "rejected": rejected}, kept)


def register_deployments(cat: Catalog) -> Change:
    """Register all deployments with their member services into an empty store.

    A member counts when its service exists. Rejections, first that applies: 'empty' (no
    counting member), 'unknown_previous' (both previous-version columns set, naming no batch
    deployment), 'previous_rejected' (some ancestor is rejected, transitively, cycles included).
    num_servizi is derived from the distinct counting members.
    """
    pn, pa = PREVIOUS_VERSION
    batch = cat["deployments"]
    cols = [c for c in batch.columns if c not in ("nome", "ambiente")]
    dedup = batch.where(F.col("nome").isNotNull() & F.col("ambiente").isNotNull()).groupBy("nome", "ambiente").agg(
        F.max(F.struct(*cols)).alias("_d")
    )
    deps = dedup.select("nome", "ambiente", *[F.col(f"_d.{c}").alias(c) for c in cols])
    services = cat["servizi"].select(F.col("nome").alias("nome_servizio")).distinct()
    members = (
        cat["servizi_deployed"]
        .select("nome_servizio", "nome_deployment", "ambiente_deployment")
        .distinct()
        .join(services, "nome_servizio", "left_semi")
    )
    counts = members.groupBy(
        F.col("nome_deployment").alias("nome"), F.col("ambiente_deployment").alias("ambiente")
    ).agg(F.count(F.lit(1)).alias("_members"))
    keys = deps.select(F.col("nome").alias(pn), F.col("ambiente").alias(pa), F.lit(True).alias("_prev_exists"))
    linked = left_join(deps.join(counts, ["nome", "ambiente"], "left"), keys, [pn, pa])
    both = F.col(pn).isNotNull() & F.col(pa).isNotNull()
    linked = linked.select(
        "*",
        F.col("_members").isNull().alias("_empty"),
        (both & F.col("_prev_exists").isNull()).alias("_unknown"),
    )
    nodes = linked.select(
        F.col("nome").alias("kn"),
        F.col("ambiente").alias("ka"),
        F.when(both & F.col("_prev_exists").isNotNull(), F.col(pn)).alias("pn"),
        F.when(both & F.col("_prev_exists").isNotNull(), F.col(pa)).alias("pa"),
        (F.col("_empty") | F.col("_unknown")).alias("bad"),
    )
    paths = rejected_with_ancestors(nodes, "bad").select(
        F.col("kn").alias("nome"), F.col("ka").alias("ambiente"), "bad_path"
    )
    decided = linked.join(paths, ["nome", "ambiente"]).withColumn(
        "reason",
        F.when(F.col("_empty"), "empty")
        .when(F.col("_unknown"), "unknown_previous")
        .when(F.col("bad_path"), "previous_rejected"),
    )
    kept: list[DataFrame] = []
    decided = _keep(decided.withColumn("accepted", F.col("reason").isNull()), kept)
    report = decided.select(
        "nome",
        "ambiente",
        "accepted",
        "reason",
        F.when(F.col("accepted"), F.col("_members")).alias("num_servizi"),
    )
    accepted = decided.where("accepted").select(
        *[
            F.col("_members").cast("int").alias(c)
            if c == "num_servizi"
            else F.col(c)
            for c in batch.columns
        ]
    )
    accepted_keys = accepted.select(
        F.col("nome").alias("nome_deployment"), F.col("ambiente").alias("ambiente_deployment")
    )
    kept_members = members.join(accepted_keys, ["nome_deployment", "ambiente_deployment"], "left_semi")
    rejected = decided.where(~F.col("accepted")).select(*batch.columns, "reason")
    return Change(
        report,
        {"deployments": accepted, "servizi_deployed": kept_members, "rejected": rejected, "report": report},
        kept,
    )


_FEED = """(SELECT DISTINCT change_id, lower(trim(op)) AS op, nome, nome_servizio, stato, hostname_nodo, seq,
        changed_at, received_at FROM container_changes)"""

APPEND_CONTAINERS_SQL = f"""
WITH b AS (SELECT * FROM {_FEED} WHERE op = 'add'),
     c AS (SELECT b.*,
             CASE WHEN nome IS NULL OR nome_servizio IS NULL OR stato IS NULL OR hostname_nodo IS NULL THEN 'null'
                  WHEN length(nome) > 64 OR length(nome_servizio) > 64 OR length(stato) > 64
                       OR length(hostname_nodo) > 64 THEN 'too_long'
                  WHEN nome_servizio NOT IN (SELECT nome FROM servizi WHERE nome IS NOT NULL) THEN 'unknown_service'
                  WHEN hostname_nodo NOT IN (SELECT hostname FROM nodi WHERE hostname IS NOT NULL) THEN 'unknown_node'
             END AS pre FROM b),
     f AS (SELECT nome, nome_servizio, arg_min(change_id, (seq, changed_at, change_id)) AS first_id
           FROM c WHERE pre IS NULL GROUP BY 1, 2)
SELECT c.change_id, c.nome, c.nome_servizio,
       COALESCE(c.pre, CASE WHEN EXISTS (SELECT 1 FROM containers k WHERE k.nome = c.nome
                                          AND k.nome_servizio = c.nome_servizio)
                              OR c.change_id <> f.first_id THEN 'duplicate_key' END) IS NULL AS accepted,
       COALESCE(c.pre, CASE WHEN EXISTS (SELECT 1 FROM containers k WHERE k.nome = c.nome
                                          AND k.nome_servizio = c.nome_servizio)
                              OR c.change_id <> f.first_id THEN 'duplicate_key' END) AS reason
FROM c LEFT JOIN f ON f.nome = c.nome AND f.nome_servizio = c.nome_servizio
"""

DELETE_BLOCKERS_SQL = """
SELECT DISTINCT c.hostname_nodo AS parent_key, 'containers' AS child_table, [c.nome, c.nome_servizio] AS child_key
FROM containers c JOIN nodi n ON n.hostname = c.hostname_nodo WHERE n.stato = 'Down'
"""

DELETE_SERVICES_CASCADE_SQL = """
WITH gone AS (SELECT DISTINCT nome FROM servizi WHERE num_repliche = 0)
SELECT 'servizi' AS table_name, (SELECT COUNT(*) FROM servizi) AS rows_before,
       (SELECT COUNT(*) FROM servizi WHERE nome NOT IN (SELECT nome FROM gone)) AS rows_after
UNION ALL SELECT 'containers', (SELECT COUNT(*) FROM containers),
       (SELECT COUNT(*) FROM containers WHERE nome_servizio IS NULL OR nome_servizio NOT IN (SELECT nome FROM gone))
UNION ALL SELECT 'montaggi', (SELECT COUNT(*) FROM montaggi),
       (SELECT COUNT(*) FROM montaggi WHERE container_nome_servizio IS NULL
          OR container_nome_servizio NOT IN (SELECT nome FROM gone))
UNION ALL SELECT 'servizi_deployed', (SELECT COUNT(*) FROM servizi_deployed),
       (SELECT COUNT(*) FROM servizi_deployed WHERE nome_servizio IS NULL OR nome_servizio NOT IN (SELECT nome FROM gone))
"""

DELETE_DEPLOYMENTS_DETACH_SQL = """
WITH gone AS (SELECT DISTINCT nome, ambiente FROM deployments WHERE esito = 'failed' AND ambiente = 'sviluppo')
SELECT DISTINCT d.nome, d.ambiente, d.nome_versione_precedente AS old_nome, d.ambiente_versione_precedente AS old_ambiente
FROM deployments d JOIN gone g ON g.nome = d.nome_versione_precedente AND g.ambiente = d.ambiente_versione_precedente
WHERE NOT EXISTS (SELECT 1 FROM gone x WHERE x.nome = d.nome AND x.ambiente = d.ambiente)
"""

DECOMMISSION_NODES_SQL = """
WITH chosen AS (SELECT DISTINCT hostname FROM nodi WHERE stato = 'Down'),
     blk AS (SELECT hostname_nodo AS hostname, COUNT(DISTINCT (nome, nome_servizio)) AS n FROM containers
             WHERE hostname_nodo IN (SELECT hostname FROM chosen) GROUP BY 1),
     vol AS (SELECT v.hostname_nodo AS hostname, v.nome FROM volumi_locali v
             WHERE v.hostname_nodo IN (SELECT hostname FROM chosen) AND v.hostname_nodo NOT IN (SELECT hostname FROM blk))
SELECT c.hostname, blk.n IS NULL AS removed, COALESCE(blk.n, 0) AS blocking_containers,
       CASE WHEN blk.n IS NULL THEN (SELECT COUNT(*) FROM vol WHERE vol.hostname = c.hostname) ELSE 0 END AS local_volumes,
       CASE WHEN blk.n IS NULL THEN (SELECT COUNT(*) FROM montaggi m JOIN vol ON vol.nome = m.nome_volume
                                     WHERE m.tipo_volume = 'locale' AND vol.hostname = c.hostname) ELSE 0 END AS local_mounts,
       CASE WHEN blk.n IS NULL THEN (SELECT COUNT(*) FROM allocazioni_distribuite a WHERE a.hostname_nodo = c.hostname)
            ELSE 0 END AS allocations
FROM chosen c LEFT JOIN blk USING (hostname)
"""

APPLY_CONTAINER_CHANGES_SQL = f"""
WITH ev AS (SELECT * FROM {_FEED} WHERE op IN ('add', 'update', 'remove')),
     dec AS (SELECT nome, nome_servizio, arg_max((op, stato, hostname_nodo), (seq, changed_at, change_id)) AS d
             FROM ev GROUP BY 1, 2),
     cur AS (SELECT DISTINCT nome, stato, hostname_nodo, nome_servizio FROM containers),
     tent AS (SELECT c.* FROM cur c WHERE NOT EXISTS (SELECT 1 FROM dec WHERE dec.nome = c.nome
                                                      AND dec.nome_servizio = c.nome_servizio)
              UNION ALL SELECT nome, d[2], d[3], nome_servizio FROM dec WHERE d[1] <> 'remove'),
     emptied AS (SELECT DISTINCT nome_servizio FROM cur
                 WHERE nome_servizio NOT IN (SELECT nome_servizio FROM tent WHERE nome_servizio IS NOT NULL)),
     app AS (SELECT * FROM dec WHERE nome_servizio NOT IN (SELECT nome_servizio FROM emptied))
SELECT DISTINCT * FROM (
  SELECT c.* FROM cur c WHERE NOT EXISTS (SELECT 1 FROM app WHERE app.nome = c.nome AND app.nome_servizio = c.nome_servizio)
  UNION ALL SELECT nome, d[2], d[3], nome_servizio FROM app WHERE d[1] <> 'remove')
"""

REGISTER_DEPLOYMENTS_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM deployments),
     m AS (SELECT nome_deployment AS nome, ambiente_deployment AS ambiente, COUNT(DISTINCT nome_servizio) AS k
           FROM servizi_deployed WHERE nome_servizio IN (SELECT nome FROM servizi) GROUP BY 1, 2),
     n AS (SELECT d.nome, d.ambiente, m.k,
                  m.k IS NULL AS empty,
                  (d.nome_versione_precedente IS NOT NULL AND d.ambiente_versione_precedente IS NOT NULL
                   AND p.nome IS NULL) AS unknown,
                  CASE WHEN p.nome IS NOT NULL THEN d.nome_versione_precedente END AS pn,
                  CASE WHEN p.nome IS NOT NULL THEN d.ambiente_versione_precedente END AS pa
           FROM d LEFT JOIN m USING (nome, ambiente)
           LEFT JOIN (SELECT DISTINCT nome, ambiente FROM d) p
             ON p.nome = d.nome_versione_precedente AND p.ambiente = d.ambiente_versione_precedente),
     rej(nome, ambiente) AS (
       SELECT nome, ambiente FROM n WHERE empty OR unknown
       UNION
       SELECT n.nome, n.ambiente FROM n JOIN rej r ON n.pn = r.nome AND n.pa = r.ambiente)
SELECT n.nome, n.ambiente,
       CASE WHEN n.empty THEN 'empty' WHEN n.unknown THEN 'unknown_previous'
            WHEN r.nome IS NOT NULL THEN 'previous_rejected' END IS NULL AS accepted,
       CASE WHEN n.empty THEN 'empty' WHEN n.unknown THEN 'unknown_previous'
            WHEN r.nome IS NOT NULL THEN 'previous_rejected' END AS reason,
       CASE WHEN r.nome IS NULL THEN n.k END AS num_servizi
FROM n LEFT JOIN (SELECT DISTINCT * FROM rej) r USING (nome, ambiente)
"""
