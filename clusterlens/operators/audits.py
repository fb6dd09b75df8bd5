"""Integrity audits: keys, required columns, checks, declared lengths, references, placement rules,
version links, participation, subtype names and value domains.

The store that exports these tables declares its rules but nothing enforces them on the way
out, so each rule is re-expressed as a whole-table job driven by the table specification in
`clusterlens.schema`. Every audit returns violations only; clean data gives no rows. Each
table is scanned once per audit: per-column checks are folded into one aggregate or one
exploded array per table rather than one pass per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import all_not_null, is_ipv4, key_array, union_all
from clusterlens.operators.mounts import volumes_by_kind
from clusterlens.schema import (
    CONTAINER_KEY,
    CONTAINER_STATES,
    DEPLOYMENT_KEY,
    ENVIRONMENTS,
    INVENTORY,
    NODE_STATES,
    OUTCOMES,
    PERMISSION_PATTERN,
    PREVIOUS_VERSION,
    REFERENCES,
    TABLES,
    VOLUME_KINDS,
)
from clusterlens.session import materialize


def _unpivot(df: DataFrame, pairs: Sequence[tuple[str, Column]], name_col: str, fields: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-column results into one row per column."""
    structs = [F.struct(F.lit(name).alias(name_col), *[c[i].alias(f) for i, f in enumerate(fields)]) for name, c in pairs]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select(f"_r.{name_col}", *[f"_r.{f}" for f in fields])


def perhaps_repeated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """`_hash` of every key that two or more rows hold, and of hardly any other key.

    Counting hashes moves a few bytes a row, however long keys are. The result is written, so that Spark
    knows its size and sends it to all tasks where few keys repeat, instead of shuffling whole tables.
    """
    hashes = df.groupBy(F.xxhash64(*key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    return materialize(hashes.where("_n > 1").select("_hash"), "repeated")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key values that two or more rows hold."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)


def audit_primary_keys(cat: Catalog, tables: Sequence[str] = INVENTORY) -> DataFrame:
    """Key values held by two or more rows, with how many rows and how many distinct rows.

    Repeated keys are looked for by their hashes; only rows that may have one are read in full and reduced
    to distinct ones with their multiplicity (map-side combined) before they are grouped by key.
    """
    parts = []
    for t in tables:
        spec = TABLES[t]
        keyed = cat[t].where(all_not_null(spec.key))
        rows = keyed.withColumn("_hash", F.xxhash64(*spec.key)).join(perhaps_repeated(keyed, spec.key), "_hash", "left_semi")
        distinct = rows.groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("_c"))
        dup = distinct.groupBy(*spec.key).agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("variants")).where("copies > 1")
        parts.append(dup.select(F.lit(t).alias("table_name"), key_array(*spec.key).alias("key_values"), "copies", "variants"))
    return union_all(parts)


def audit_not_null(cat: Catalog, tables: Sequence[str] = INVENTORY) -> DataFrame:
    """NULL counts of required columns, one global aggregate per table."""
    parts = []
    for t in tables:
        spec = TABLES[t]
        wide = cat[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        long = _unpivot(wide, [(c, [F.col(c)]) for c in spec.required], "column_name", ["null_rows"])
        parts.append(long.where(F.col("null_rows") > 0).select(F.lit(t).alias("table_name"), "column_name", "null_rows"))
    return union_all(parts)


# (table, column, failing predicate) for the declared CHECK constraints; NULL passes a CHECK.
CHECK_RULES = [
    ("servizi", "num_repliche", lambda c: c < 1),
    ("deployments", "num_servizi", lambda c: c < 1),
    ("volumi_locali", "dimensione", lambda c: c <= 0),
    ("volumi_globali", "dimensione", lambda c: c <= 0),
    ("volumi_distribuiti", "dimensione", lambda c: c <= 0),
]


def audit_checks(cat: Catalog) -> DataFrame:
    """Rows breaking a CHECK: counters below one, sizes not above zero."""
    parts = []
    for t, column, fails in CHECK_RULES:
        key = TABLES[t].key
        c = F.col(column)
        parts.append(
            cat[t]
            .where(c.isNotNull() & fails(c))
            .select(
                F.lit(t).alias("table_name"),
                key_array(*key).alias("key_values"),
                F.lit(column).alias("column_name"),
                c.cast("long").alias("bad_value"),
            )
            .distinct()
        )
    return union_all(parts)


def declared_length(c) -> Column:
    """Length in characters; trailing blanks of fixed-width columns do not count."""
    return F.length(F.rtrim(F.col(c.name)) if c.fixed_width else F.col(c.name))


def audit_types(cat: Catalog, tables: Sequence[str] = INVENTORY) -> DataFrame:
    """String values longer than their declared limit, per column, in one aggregate per table."""
    parts = []
    for t in tables:
        spec = TABLES[t]
        limited = [c for c in spec.columns if c.limit is not None]
        if not limited:
            continue
        aggs = []
        for c in limited:
            n = declared_length(c)
            aggs += [F.count_if(n > c.limit).alias(f"{c.name}__n"), F.max(n).alias(f"{c.name}__max")]
        wide = cat[t].agg(*aggs)
        pairs = [(c.name, [F.col(f"{c.name}__n"), F.col(f"{c.name}__max")]) for c in limited]
        long = _unpivot(wide, pairs, "column_name", ["over_long", "max_length"])
        parts.append(
            long.where(F.col("over_long") > 0).select(
                F.lit(t).alias("table_name"), "column_name", "over_long", F.col("max_length").cast("int")
            )
        )
    return union_all(parts)


def audit_foreign_keys(cat: Catalog) -> DataFrame:
    """Child values with no parent row, per declared reference; a value with a NULL part is exempt.

    Children are reduced to distinct values with their row counts before the anti-join, and the
    parents to distinct keys, so both sides of the shuffle are as small as they can be.
    """
    parts = []
    for ref in REFERENCES:
        child = (
            cat[ref.child]
            .where(all_not_null(ref.child_cols))
            .groupBy(*ref.child_cols)
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parent = cat[ref.parent].select(
            *[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.child_cols, strict=True)]
        ).distinct()
        parts.append(
            child.join(parent, list(ref.child_cols), "left_anti").select(
                F.lit(ref.label).alias("fk"), key_array(*ref.child_cols).alias("key_values"), "child_rows"
            )
        )
    # A mount names its volume in the table of its own kind; any other kind word is an orphan.
    mounts = (
        cat["montaggi"]
        .where(F.col("nome_volume").isNotNull() & F.col("tipo_volume").isNotNull())
        .groupBy("tipo_volume", "nome_volume")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    volumes = volumes_by_kind(cat, ()).withColumnRenamed("nome", "nome_volume").distinct()
    orphans = mounts.join(volumes, ["tipo_volume", "nome_volume"], "left_anti")
    parts.append(
        orphans.groupBy("nome_volume")
        .agg(F.sum("child_rows").alias("child_rows"))
        .select(F.lit("montaggi.nome_volume").alias("fk"), key_array("nome_volume").alias("key_values"), "child_rows")
    )
    return union_all(parts)


def _container_hosts(cat: Catalog, host_alias: str) -> DataFrame:
    return (
        cat["containers"]
        .where(F.col("hostname_nodo").isNotNull())
        .select(
            F.col("nome").alias("container_nome"),
            F.col("nome_servizio").alias("container_nome_servizio"),
            F.col("hostname_nodo").alias(host_alias),
        )
    )


def audit_local_mounts(cat: Catalog) -> DataFrame:
    """Local mounts whose container row and volume sit on different, known nodes."""
    mounts = cat["montaggi"].where(F.col("tipo_volume") == "locale").select(*CONTAINER_KEY, "nome_volume").distinct()
    volumes = (
        cat["volumi_locali"]
        .where(F.col("hostname_nodo").isNotNull())
        .select(F.col("nome").alias("nome_volume"), F.col("hostname_nodo").alias("volume_host"))
        .distinct()
    )
    return (
        mounts.join(volumes, "nome_volume")
        .join(_container_hosts(cat, "container_host"), list(CONTAINER_KEY))
        .where(F.col("container_host") != F.col("volume_host"))
        .select(*CONTAINER_KEY, "nome_volume", "container_host", "volume_host")
        .distinct()
    )


def audit_distributed_mounts(cat: Catalog) -> DataFrame:
    """Distributed mounts with no allocation of the volume on the container's node."""
    mounts = (
        cat["montaggi"].where(F.col("tipo_volume") == "distribuito").select(*CONTAINER_KEY, "nome_volume").distinct()
    )
    allocations = cat["allocazioni_distribuite"].select("hostname_nodo", "nome_volume").distinct()
    return (
        mounts.join(_container_hosts(cat, "hostname_nodo"), list(CONTAINER_KEY))
        .join(allocations, ["hostname_nodo", "nome_volume"], "left_anti")
        .select(*CONTAINER_KEY, "nome_volume", "hostname_nodo")
        .distinct()
    )


def audit_version_links(cat: Catalog) -> DataFrame:
    """Previous versions named by several deployments (forks), and half-NULL links."""
    d = cat["deployments"]
    pn, pa = PREVIOUS_VERSION
    forks = (
        d.where(F.col(pn).isNotNull() & F.col(pa).isNotNull())
        .groupBy(F.col(pn).alias("nome"), F.col(pa).alias("ambiente"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("nome", "ambiente", F.lit("fork").alias("problem"), "n")
    )
    half = (
        d.where(F.col(pn).isNull() != F.col(pa).isNull())
        .groupBy("nome", "ambiente")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("nome", "ambiente", F.lit("half_null").alias("problem"), "n")
    )
    return forks.unionByName(half)


def audit_participation(cat: Catalog) -> DataFrame:
    """Deployments without services, services without containers, distributed volumes without allocations."""
    members = cat["servizi_deployed"].select(
        F.col("nome_deployment").alias("nome"), F.col("ambiente_deployment").alias("ambiente")
    ).distinct()
    deployments = cat["deployments"].select(*DEPLOYMENT_KEY).distinct().join(members, list(DEPLOYMENT_KEY), "left_anti")
    running = cat["containers"].select(F.col("nome_servizio").alias("nome")).distinct()
    services = cat["servizi"].select("nome").distinct().join(running, "nome", "left_anti")
    allocated = cat["allocazioni_distribuite"].select(F.col("nome_volume").alias("nome")).distinct()
    volumes = cat["volumi_distribuiti"].select("nome").distinct().join(allocated, "nome", "left_anti")
    return union_all(
        [
            deployments.select(F.lit("deployment").alias("kind"), key_array(*DEPLOYMENT_KEY).alias("key_values")),
            services.select(F.lit("service").alias("kind"), key_array("nome").alias("key_values")),
            volumes.select(F.lit("distributed_volume").alias("kind"), key_array("nome").alias("key_values")),
        ]
    )


def audit_subtype_keys(cat: Catalog) -> DataFrame:
    """Names shared by several volume kinds, and usernames holding both user roles."""
    volume_names = union_all(
        [cat[table].select("nome", F.lit(kind).alias("kind")) for kind, table in VOLUME_KINDS.items()]
    ).withColumnRenamed("nome", "name")
    user_names = cat["developers"].select(F.col("username").alias("name"), F.lit("developer").alias("kind")).unionByName(
        cat["nodi"].select(F.col("username_admin").alias("name"), F.lit("admin").alias("kind"))
    )
    parts = []
    for family, names in (("volume", volume_names), ("user", user_names)):
        shared = (
            names.where(F.col("name").isNotNull())
            .distinct()
            .groupBy("name")
            .agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
            .where(F.size("kinds") > 1)
        )
        parts.append(shared.select(F.lit(family).alias("family"), "name", "kinds"))
    return union_all(parts)


DEFAULT_DOMAINS: dict[tuple[str, str], list[str]] = {
    ("nodi", "stato"): NODE_STATES,
    ("containers", "stato"): CONTAINER_STATES,
    ("deployments", "ambiente"): ENVIRONMENTS,
    ("servizi_deployed", "ambiente_deployment"): ENVIRONMENTS,
    ("deployments", "esito"): OUTCOMES,
    ("montaggi", "tipo_volume"): list(VOLUME_KINDS),
}

# Columns whose domain is a shape rather than a list of words.
PATTERN_DOMAINS = {
    ("montaggi", "permessi"): lambda c: c.rlike(PERMISSION_PATTERN),
    ("nodi", "indirizzo_ip"): is_ipv4,
}


def audit_domains(cat: Catalog, domains: Mapping[tuple[str, str], Sequence[str]] | None = None) -> DataFrame:
    """Values outside their column's domain, with how many rows hold each.

    Each table is scanned once: every checked column contributes one optional element to an
    array, the array is exploded and the failing values are counted with partial aggregation.
    """
    lists = dict(DEFAULT_DOMAINS if domains is None else domains)
    checks: dict[str, list[tuple[str, Column]]] = {}
    for (t, c), words in lists.items():
        checks.setdefault(t, []).append((c, ~F.col(c).isin(*words)))
    for (t, c), ok in PATTERN_DOMAINS.items():
        checks.setdefault(t, []).append((c, ~ok(F.col(c))))
    parts = []
    for t, cols in checks.items():
        failing = F.array(
            *[
                F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
                for c, bad in cols
            ]
        )
        parts.append(
            cat[t]
            .select(F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("_f"))
            .groupBy(F.col("_f.column_name").alias("column_name"), F.col("_f.bad_value").alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), "column_name", "bad_value", "row_count")
        )
    return union_all(parts)


# An image pinned by content: the reference ends in '@algorithm:encoded', as in '@sha256:<64 hex>'.
DIGEST_PATTERN = "@[a-z0-9]+([+._-][a-z0-9]+)*:[a-zA-Z0-9=_-]+$"


def service_image_audit(cat: Catalog) -> DataFrame:
    """Services that cannot be pulled as declared: image missing or longer than its column allows.

    One row per distinct (service, image) pair with a problem: 'missing' when the image is NULL or
    blank, 'over_long' when it exceeds the declared length (digest-pinned references usually do).
    Each row carries the image length, whether it is in digest form, and the containers of the
    service: rows, rows in state 'running', and distinct hosts. Containers are cut to the flagged
    services by a semi-join and reduced per service with partial aggregation before the small
    result meets the flagged rows, so a service holding most containers costs one row per host.
    """
    spec = TABLES["servizi"].column("immagine")
    image = F.col("immagine")
    length = declared_length(spec)
    problem = (
        F.when(image.isNull() | (F.trim(image) == ""), F.lit("missing"))
        .when(length > spec.limit, F.lit("over_long"))
    )
    flagged = (
        cat["servizi"]
        .select("nome", "immagine")
        .distinct()
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
    )
    names = flagged.select(F.col("nome").alias("nome_servizio")).distinct()
    running = (
        cat["containers"]
        .select("nome_servizio", "stato", "hostname_nodo")
        .join(names, "nome_servizio", "left_semi")
        .groupBy(F.col("nome_servizio").alias("nome"))
        .agg(
            F.count(F.lit(1)).alias("containers"),
            F.count_if(F.col("stato") == "running").alias("running"),
            F.countDistinct("hostname_nodo").alias("nodes"),
        )
    )
    zero = F.lit(0).cast("long")
    return flagged.join(running, "nome", "left").select(
        "nome",
        "immagine",
        "problem",
        length.cast("int").alias("image_length"),
        F.coalesce(image.rlike(DIGEST_PATTERN), F.lit(False)).alias("digest"),
        *[F.coalesce(c, zero).alias(c) for c in ("containers", "running", "nodes")],
    )


def _pk_sql() -> str:
    parts = []
    for t in INVENTORY:
        spec = TABLES[t]
        cols = ", ".join(spec.column_names)
        key = ", ".join(spec.key)
        notnull = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
        arr = ", ".join(f"CAST({k} AS VARCHAR)" for k in spec.key)
        parts.append(
            f"SELECT '{t}' AS table_name, [{arr}] AS key_values, SUM(c)::BIGINT AS copies, COUNT(*) AS variants "
            f"FROM (SELECT {cols}, COUNT(*) AS c FROM {t} WHERE {notnull} GROUP BY ALL) GROUP BY {key} "
            f"HAVING SUM(c) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for t in INVENTORY:
        for c in TABLES[t].required:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS null_rows FROM {t} "
                f"WHERE {c} IS NULL HAVING COUNT(*) > 0"
            )
    return "\nUNION ALL\n".join(parts)


def _checks_sql() -> str:
    ops = {"num_repliche": "< 1", "num_servizi": "< 1", "dimensione": "<= 0"}
    parts = []
    for t, c, _ in CHECK_RULES:
        arr = ", ".join(f"CAST({k} AS VARCHAR)" for k in TABLES[t].key)
        parts.append(
            f"SELECT DISTINCT '{t}' AS table_name, [{arr}] AS key_values, '{c}' AS column_name, "
            f"CAST({c} AS BIGINT) AS bad_value FROM {t} WHERE {c} {ops[c]}"
        )
    return "\nUNION ALL\n".join(parts)


def _types_sql() -> str:
    parts = []
    for t in INVENTORY:
        for c in TABLES[t].columns:
            if c.limit is None:
                continue
            ln = f"length(rtrim({c.name}))" if c.fixed_width else f"length({c.name})"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, "
                f"COUNT(*) FILTER (WHERE {ln} > {c.limit}) AS over_long, CAST(MAX({ln}) AS INTEGER) AS max_length "
                f"FROM {t} HAVING COUNT(*) FILTER (WHERE {ln} > {c.limit}) > 0"
            )
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for ref in REFERENCES:
        cc = ", ".join(ref.child_cols)
        notnull = " AND ".join(f"ch.{c} IS NOT NULL" for c in ref.child_cols)
        cond = " AND ".join(f"p.{p} = ch.{c}" for p, c in zip(ref.parent_cols, ref.child_cols, strict=True))
        arr = ", ".join(f"CAST({c} AS VARCHAR)" for c in ref.child_cols)
        parts.append(
            f"SELECT '{ref.label}' AS fk, [{arr}] AS key_values, COUNT(*) AS child_rows FROM {ref.child} ch "
            f"WHERE {notnull} AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {cond}) GROUP BY {cc}"
        )
    parts.append(
        "SELECT 'montaggi.nome_volume' AS fk, [nome_volume] AS key_values, COUNT(*) AS child_rows FROM montaggi m "
        "WHERE nome_volume IS NOT NULL AND tipo_volume IS NOT NULL AND NOT ("
        "(tipo_volume = 'locale' AND EXISTS (SELECT 1 FROM volumi_locali v WHERE v.nome = m.nome_volume)) OR "
        "(tipo_volume = 'globale' AND EXISTS (SELECT 1 FROM volumi_globali v WHERE v.nome = m.nome_volume)) OR "
        "(tipo_volume = 'distribuito' AND EXISTS (SELECT 1 FROM volumi_distribuiti v WHERE v.nome = m.nome_volume))"
        ") GROUP BY nome_volume"
    )
    return "\nUNION ALL\n".join(parts)


AUDIT_PRIMARY_KEYS_SQL = _pk_sql()
AUDIT_NOT_NULL_SQL = _not_null_sql()
AUDIT_CHECKS_SQL = _checks_sql()
AUDIT_TYPES_SQL = _types_sql()
AUDIT_FOREIGN_KEYS_SQL = _fk_sql()

AUDIT_LOCAL_MOUNTS_SQL = """
SELECT DISTINCT m.container_nome, m.container_nome_servizio, m.nome_volume,
       c.hostname_nodo AS container_host, v.hostname_nodo AS volume_host
FROM montaggi m
JOIN volumi_locali v ON v.nome = m.nome_volume
JOIN containers c ON c.nome = m.container_nome AND c.nome_servizio = m.container_nome_servizio
WHERE m.tipo_volume = 'locale' AND c.hostname_nodo <> v.hostname_nodo
"""

AUDIT_DISTRIBUTED_MOUNTS_SQL = """
SELECT DISTINCT m.container_nome, m.container_nome_servizio, m.nome_volume, c.hostname_nodo
FROM montaggi m
JOIN containers c ON c.nome = m.container_nome AND c.nome_servizio = m.container_nome_servizio
WHERE m.tipo_volume = 'distribuito' AND c.hostname_nodo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM allocazioni_distribuite a
                  WHERE a.hostname_nodo = c.hostname_nodo AND a.nome_volume = m.nome_volume)
"""

AUDIT_VERSION_LINKS_SQL = """
SELECT nome_versione_precedente AS nome, ambiente_versione_precedente AS ambiente, 'fork' AS problem, COUNT(*) AS n
FROM deployments WHERE nome_versione_precedente IS NOT NULL AND ambiente_versione_precedente IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1
UNION ALL
SELECT nome, ambiente, 'half_null', COUNT(*) FROM deployments
WHERE (nome_versione_precedente IS NULL) <> (ambiente_versione_precedente IS NULL) GROUP BY 1, 2
"""

AUDIT_PARTICIPATION_SQL = """
SELECT DISTINCT 'deployment' AS kind, [nome, ambiente] AS key_values FROM deployments d
WHERE NOT EXISTS (SELECT 1 FROM servizi_deployed s WHERE s.nome_deployment = d.nome AND s.ambiente_deployment = d.ambiente)
UNION ALL
SELECT DISTINCT 'service', [nome] FROM servizi s WHERE NOT EXISTS (SELECT 1 FROM containers c WHERE c.nome_servizio = s.nome)
UNION ALL
SELECT DISTINCT 'distributed_volume', [nome] FROM volumi_distribuiti v
WHERE NOT EXISTS (SELECT 1 FROM allocazioni_distribuite a WHERE a.nome_volume = v.nome)
"""

AUDIT_SUBTYPE_KEYS_SQL = """
WITH v AS (SELECT DISTINCT nome AS name, 'locale' AS kind FROM volumi_locali
           UNION SELECT nome, 'globale' FROM volumi_globali UNION SELECT nome, 'distribuito' FROM volumi_distribuiti),
     u AS (SELECT DISTINCT username AS name, 'developer' AS kind FROM developers UNION SELECT username_admin, 'admin' FROM nodi)
SELECT 'volume' AS family, name, list_sort(list(DISTINCT kind)) AS kinds FROM v WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT kind) > 1
UNION ALL
SELECT 'user', name, list_sort(list(DISTINCT kind)) FROM u WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT kind) > 1
"""

AUDIT_DOMAINS_SQL = """
SELECT 'nodi' AS table_name, 'stato' AS column_name, stato AS bad_value, COUNT(*) AS row_count FROM nodi
WHERE stato NOT IN ('Ready', 'Down', 'Drain') GROUP BY stato
UNION ALL SELECT 'containers', 'stato', stato, COUNT(*) FROM containers
WHERE stato NOT IN ('running', 'created', 'paused', 'dead') GROUP BY stato
UNION ALL SELECT 'deployments', 'ambiente', ambiente, COUNT(*) FROM deployments
WHERE ambiente NOT IN ('sviluppo', 'test', 'produzione') GROUP BY ambiente
UNION ALL SELECT 'servizi_deployed', 'ambiente_deployment', ambiente_deployment, COUNT(*) FROM servizi_deployed
WHERE ambiente_deployment NOT IN ('sviluppo', 'test', 'produzione') GROUP BY ambiente_deployment
UNION ALL SELECT 'deployments', 'esito', esito, COUNT(*) FROM deployments
WHERE esito NOT IN ('success', 'running', 'failed') GROUP BY esito
UNION ALL SELECT 'montaggi', 'tipo_volume', tipo_volume, COUNT(*) FROM montaggi
WHERE tipo_volume NOT IN ('locale', 'globale', 'distribuito') GROUP BY tipo_volume
UNION ALL SELECT 'montaggi', 'permessi', permessi, COUNT(*) FROM montaggi
WHERE NOT regexp_full_match(permessi, '[r-][w-][x-]') GROUP BY permessi
UNION ALL SELECT 'nodi', 'indirizzo_ip', indirizzo_ip, COUNT(*) FROM nodi
WHERE NOT (regexp_full_match(indirizzo_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
           AND list_bool_and(list_transform(string_split(indirizzo_ip, '.'), lambda x: TRY_CAST(x AS INTEGER) <= 255)))
GROUP BY indirizzo_ip
"""

SERVICE_IMAGE_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT nome, immagine FROM servizi),
     f AS (SELECT nome, immagine,
                  CASE WHEN immagine IS NULL OR trim(immagine) = '' THEN 'missing'
                       WHEN length(immagine) > 64 THEN 'over_long' END AS problem
           FROM s),
     c AS (SELECT nome_servizio AS nome, COUNT(*) AS containers,
                  COUNT(*) FILTER (WHERE stato = 'running') AS running,
                  COUNT(DISTINCT hostname_nodo) AS nodes
           FROM containers GROUP BY 1)
SELECT f.nome, f.immagine, f.problem, length(f.immagine)::INTEGER AS image_length,
       COALESCE(regexp_matches(f.immagine, '@[a-z0-9]+([+._-][a-z0-9]+)*:[a-zA-Z0-9=_-]+$'), false) AS digest,
       COALESCE(c.containers, 0) AS containers, COALESCE(c.running, 0) AS running, COALESCE(c.nodes, 0) AS nodes
FROM f LEFT JOIN c USING (nome)
WHERE f.problem IS NOT NULL
"""
