"""Inventory summaries per service, node, environment, developer and volume.

Every summary aggregates each table on its own grouping key first and joins only the
aggregates, so joins carry one row per group instead of one per container or mount, and a
service or node holding a large share of the rows is reduced by map-side partial aggregation
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import union_all
from clusterlens.operators.mounts import volumes_by_kind
from clusterlens.schema import CONTAINER_KEY


def service_placement(cat: Catalog) -> DataFrame:
    """Per service: distinct containers, distinct hosts, and containers on hosts that are not Ready.

    Rows without a host are unready outright and never enter the join, so NULL hosts cannot pile
    up in one shuffle partition; the rest meet the set of Ready hosts in a left join.
    """
    rows = cat["containers"].select("nome_servizio", "nome", "hostname_nodo").distinct()
    ready = cat["nodi"].where(F.col("stato") == "Ready").select(F.col("hostname").alias("hostname_nodo")).distinct()
    ready = ready.withColumn("_ready", F.lit(True))
    hosted = rows.where(F.col("hostname_nodo").isNotNull()).join(ready, "hostname_nodo", "left")
    flagged = union_all(
        [
            hosted.select("nome_servizio", "nome", "hostname_nodo", F.col("_ready").isNull().alias("_unready")),
            rows.where(F.col("hostname_nodo").isNull()).select(
                "nome_servizio", "nome", "hostname_nodo", F.lit(True).alias("_unready")
            ),
        ]
    )
    per_container = flagged.groupBy("nome_servizio", "nome").agg(F.max("_unready").alias("_unready"))
    containers = per_container.groupBy("nome_servizio").agg(
        F.count(F.lit(1)).alias("containers"), F.count_if("_unready").alias("unready")
    )
    nodes = (
        rows.where(F.col("hostname_nodo").isNotNull())
        .select("nome_servizio", "hostname_nodo")
        .distinct()
        .groupBy("nome_servizio")
        .agg(F.count(F.lit(1)).alias("nodes"))
    )
    return containers.join(nodes, "nome_servizio", "left").select(
        "nome_servizio", "containers", F.coalesce("nodes", F.lit(0)).alias("nodes"), "unready"
    )


def node_inventory(cat: Catalog) -> DataFrame:
    """Per node: containers, services, local volumes and their size, allocations and mounts."""
    placed = (
        cat["containers"]
        .where(F.col("hostname_nodo").isNotNull())
        .select(F.col("hostname_nodo").alias("hostname"), "nome", "nome_servizio")
        .distinct()
    )
    per_node = placed.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("containers"), F.countDistinct("nome_servizio").alias("services")
    )
    mounts_per_container = cat["montaggi"].groupBy(*CONTAINER_KEY).agg(F.count(F.lit(1)).alias("_m"))
    mounts = (
        placed.join(
            mounts_per_container,
            (placed.nome == mounts_per_container.container_nome)
            & (placed.nome_servizio == mounts_per_container.container_nome_servizio),
        )
        .groupBy("hostname")
        .agg(F.sum("_m").alias("mounts"))
    )
    local = (
        cat["volumi_locali"]
        .groupBy(F.col("hostname_nodo").alias("hostname"))
        .agg(F.count(F.lit(1)).alias("local_volumes"), F.sum(F.col("dimensione").cast("long")).alias("local_kb"))
    )
    allocations = (
        cat["allocazioni_distribuite"]
        .groupBy(F.col("hostname_nodo").alias("hostname"))
        .agg(F.countDistinct("nome_volume").alias("allocations"))
    )
    out = cat["nodi"].select("hostname", "stato")
    for part in (per_node, local, allocations, mounts):
        out = out.join(part, "hostname", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "hostname",
        "stato",
        *[
            F.coalesce(c, zero).alias(c)
            for c in ["containers", "services", "local_volumes", "local_kb", "allocations", "mounts"]
        ],
    )


def outcome_rates_by_environment(cat: Catalog) -> DataFrame:
    """Deployment outcomes per environment and the share that failed."""
    counts = cat["deployments"].groupBy("ambiente").agg(
        F.count(F.lit(1)).alias("deployments"),
        F.count_if(F.col("esito") == "failed").alias("failed"),
        F.count_if(F.col("esito") == "success").alias("success"),
        F.count_if(F.col("esito") == "running").alias("running"),
    )
    return counts.select(
        "ambiente",
        "deployments",
        "failed",
        "success",
        "running",
        (F.col("deployments") - F.col("failed") - F.col("success") - F.col("running")).alias("other"),
        (F.col("failed").cast("double") / F.col("deployments")).alias("failure_rate"),
    )


def developer_activity(cat: Catalog) -> DataFrame:
    """Per developer: services authored, deployments made and failed, environments reached."""
    services = cat["servizi"].groupBy(F.col("username_developer").alias("username")).agg(
        F.count(F.lit(1)).alias("services")
    )
    deployments = cat["deployments"].groupBy(F.col("username_developer").alias("username")).agg(
        F.count(F.lit(1)).alias("deployments"),
        F.count_if(F.col("esito") == "failed").alias("failed_deployments"),
    )
    authors = cat["servizi"].select(F.col("nome").alias("nome_servizio"), F.col("username_developer").alias("username"))
    reached = cat["servizi_deployed"].select("nome_servizio", "ambiente_deployment").distinct()
    environments = (
        reached.join(authors, "nome_servizio")
        .groupBy("username")
        .agg(F.countDistinct("ambiente_deployment").alias("environments"))
    )
    out = cat["developers"].select("username", "anzianita")
    for part in (services, deployments, environments):
        out = out.join(part, "username", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "username",
        "anzianita",
        *[F.coalesce(c, zero).alias(c) for c in ["services", "deployments", "failed_deployments", "environments"]],
    )


def service_state_counts(cat: Catalog) -> DataFrame:
    """Distinct containers per service and exported state; NULL state is its own group."""
    return cat["containers"].groupBy("nome_servizio", "stato").agg(F.countDistinct("nome").alias("containers"))


def volume_usage(cat: Catalog) -> DataFrame:
    """Per volume of each kind: containers and services mounting it, and whether any mount writes."""
    users = (
        cat["montaggi"]
        .select(
            "tipo_volume",
            F.col("nome_volume").alias("nome"),
            *CONTAINER_KEY,
            (F.substring("permessi", 2, 1) == "w").alias("_w"),
        )
        .groupBy("tipo_volume", "nome", *CONTAINER_KEY)
        .agg(F.max("_w").alias("_w"))
    )
    per_volume = users.groupBy("tipo_volume", "nome").agg(
        F.count(F.lit(1)).alias("containers"),
        F.countDistinct("container_nome_servizio").alias("services"),
        F.max("_w").alias("writable"),
    )
    return (
        volumes_by_kind(cat)
        .join(per_volume, ["tipo_volume", "nome"], "left")
        .select(
            "tipo_volume",
            "nome",
            "dimensione",
            F.coalesce("containers", F.lit(0).cast("long")).alias("containers"),
            F.coalesce("services", F.lit(0).cast("long")).alias("services"),
            F.coalesce("writable", F.lit(False)).alias("writable"),
        )
    )


SERVICE_PLACEMENT_SQL = """
WITH r AS (SELECT DISTINCT c.nome_servizio, c.nome, c.hostname_nodo,
                  (c.hostname_nodo IS NULL OR n.hostname IS NULL) AS unready
           FROM containers c
           LEFT JOIN (SELECT DISTINCT hostname FROM nodi WHERE stato = 'Ready') n ON c.hostname_nodo = n.hostname)
SELECT nome_servizio, COUNT(DISTINCT nome) AS containers, COUNT(DISTINCT hostname_nodo) AS nodes,
       COUNT(DISTINCT CASE WHEN unready THEN nome END) AS unready
FROM r GROUP BY nome_servizio
"""

NODE_INVENTORY_SQL = """
WITH placed AS (SELECT DISTINCT hostname_nodo AS hostname, nome, nome_servizio FROM containers
                WHERE hostname_nodo IS NOT NULL),
     pn AS (SELECT hostname, COUNT(*) AS containers, COUNT(DISTINCT nome_servizio) AS services
            FROM placed GROUP BY hostname),
     lv AS (SELECT hostname_nodo AS hostname, COUNT(*) AS local_volumes, SUM(dimensione)::BIGINT AS local_kb
            FROM volumi_locali GROUP BY 1),
     al AS (SELECT hostname_nodo AS hostname, COUNT(DISTINCT nome_volume) AS allocations
            FROM allocazioni_distribuite GROUP BY 1),
     mt AS (SELECT p.hostname, COUNT(*) AS mounts FROM placed p JOIN montaggi m
              ON m.container_nome = p.nome AND m.container_nome_servizio = p.nome_servizio GROUP BY 1)
SELECT n.hostname, n.stato, COALESCE(pn.containers, 0) AS containers, COALESCE(pn.services, 0) AS services,
       COALESCE(lv.local_volumes, 0) AS local_volumes, COALESCE(lv.local_kb, 0) AS local_kb,
       COALESCE(al.allocations, 0) AS allocations, COALESCE(mt.mounts, 0) AS mounts
FROM nodi n LEFT JOIN pn USING (hostname) LEFT JOIN lv USING (hostname) LEFT JOIN al USING (hostname)
LEFT JOIN mt USING (hostname)
"""

OUTCOME_RATES_BY_ENVIRONMENT_SQL = """
SELECT ambiente, COUNT(*) AS deployments,
       COUNT(*) FILTER (WHERE esito = 'failed') AS failed,
       COUNT(*) FILTER (WHERE esito = 'success') AS success,
       COUNT(*) FILTER (WHERE esito = 'running') AS running,
       COUNT(*) FILTER (WHERE esito IS NULL OR esito NOT IN ('failed', 'success', 'running')) AS other,
       (COUNT(*) FILTER (WHERE esito = 'failed'))::DOUBLE / COUNT(*) AS failure_rate
FROM deployments GROUP BY ambiente
"""

DEVELOPER_ACTIVITY_SQL = """
SELECT d.username, d.anzianita,
  (SELECT COUNT(*) FROM servizi s WHERE s.username_developer = d.username) AS services,
  (SELECT COUNT(*) FROM deployments p WHERE p.username_developer = d.username) AS deployments,
  (SELECT COUNT(*) FROM deployments p WHERE p.username_developer = d.username AND p.esito = 'failed')
    AS failed_deployments,
  (SELECT COUNT(DISTINCT sd.ambiente_deployment) FROM servizi_deployed sd JOIN servizi s
     ON sd.nome_servizio = s.nome WHERE s.username_developer = d.username) AS environments
FROM developers d
"""

SERVICE_STATE_COUNTS_SQL = """
SELECT nome_servizio, stato, COUNT(DISTINCT nome) AS containers FROM containers GROUP BY nome_servizio, stato
"""

VOLUME_USAGE_SQL = """
WITH v AS (SELECT 'locale' AS tipo_volume, nome, dimensione FROM volumi_locali
           UNION ALL SELECT 'globale', nome, dimensione FROM volumi_globali
           UNION ALL SELECT 'distribuito', nome, dimensione FROM volumi_distribuiti),
     u AS (SELECT tipo_volume, nome_volume AS nome, COUNT(DISTINCT (container_nome, container_nome_servizio)) AS containers,
                  COUNT(DISTINCT container_nome_servizio) AS services,
                  bool_or(substr(permessi, 2, 1) = 'w') AS writable
           FROM montaggi GROUP BY 1, 2)
SELECT v.tipo_volume, v.nome, v.dimensione, COALESCE(u.containers, 0) AS containers,
       COALESCE(u.services, 0) AS services, COALESCE(u.writable, false) AS writable
FROM v LEFT JOIN u USING (tipo_volume, nome)
"""


def node_storage_pressure(cat: Catalog) -> DataFrame:
    """Per node: local storage held, and storage its containers mount from each kind of volume.

    local_kb is the size of the local volumes on the node. The mounted sizes count each distinct
    volume once per node, however many of the node's containers mount it: mounted_local_kb,
    mounted_global_kb and mounted_distributed_kb. foreign_local_kb is the part of mounted local
    storage whose volume sits on another node, which the placement rule forbids. Nodes are those
    of nodi; a container row counts on its own host.
    """
    from clusterlens.operators.mounts import mounts_with_size

    hosts = (
        cat["containers"]
        .where(F.col("hostname_nodo").isNotNull())
        .select(
            F.col("nome").alias("container_nome"),
            F.col("nome_servizio").alias("container_nome_servizio"),
            F.col("hostname_nodo").alias("hostname"),
        )
        .distinct()
    )
    volume_host = cat["volumi_locali"].select(
        F.lit("locale").alias("tipo_volume"), F.col("nome").alias("nome_volume"), F.col("hostname_nodo").alias("_vhost")
    ).distinct()
    used = (
        mounts_with_size(cat)
        .join(hosts, list(CONTAINER_KEY))
        .select("hostname", "tipo_volume", "nome_volume", "dimensione")
        .distinct()
        .join(volume_host, ["tipo_volume", "nome_volume"], "left")
    )
    kb = F.col("dimensione").cast("long")
    mounted = used.groupBy("hostname").agg(
        F.sum(F.when(F.col("tipo_volume") == "locale", kb)).alias("mounted_local_kb"),
        F.sum(F.when(F.col("tipo_volume") == "globale", kb)).alias("mounted_global_kb"),
        F.sum(F.when(F.col("tipo_volume") == "distribuito", kb)).alias("mounted_distributed_kb"),
        F.sum(F.when((F.col("tipo_volume") == "locale") & (F.col("_vhost") != F.col("hostname")), kb)).alias(
            "foreign_local_kb"
        ),
    )
    local = cat["volumi_locali"].groupBy(F.col("hostname_nodo").alias("hostname")).agg(
        F.sum(F.col("dimensione").cast("long")).alias("local_kb")
    )
    zero = F.lit(0).cast("long")
    cols = ["local_kb", "mounted_local_kb", "mounted_global_kb", "mounted_distributed_kb", "foreign_local_kb"]
    return (
        cat["nodi"]
        .select("hostname")
        .distinct()
        .join(local, "hostname", "left")
        .join(mounted, "hostname", "left")
        .select("hostname", *[F.coalesce(c, zero).alias(c) for c in cols])
    )


NODE_STORAGE_PRESSURE_SQL = """
WITH v AS (SELECT 'locale' AS tipo_volume, nome, dimensione FROM volumi_locali
           UNION ALL SELECT 'globale', nome, dimensione FROM volumi_globali
           UNION ALL SELECT 'distribuito', nome, dimensione FROM volumi_distribuiti),
     h AS (SELECT DISTINCT nome, nome_servizio, hostname_nodo AS hostname FROM containers WHERE hostname_nodo IS NOT NULL),
     u AS (SELECT DISTINCT h.hostname, m.tipo_volume, m.nome_volume, v.dimensione
           FROM montaggi m JOIN v ON v.tipo_volume = m.tipo_volume AND v.nome = m.nome_volume
           JOIN h ON h.nome = m.container_nome AND h.nome_servizio = m.container_nome_servizio),
     uv AS (SELECT u.*, l.hostname_nodo AS vhost FROM u LEFT JOIN (SELECT DISTINCT nome, hostname_nodo FROM volumi_locali) l
            ON u.tipo_volume = 'locale' AND l.nome = u.nome_volume),
     mt AS (SELECT hostname,
                   SUM(CASE WHEN tipo_volume = 'locale' THEN dimensione END)::BIGINT AS ml,
                   SUM(CASE WHEN tipo_volume = 'globale' THEN dimensione END)::BIGINT AS mg,
                   SUM(CASE WHEN tipo_volume = 'distribuito' THEN dimensione END)::BIGINT AS md,
                   SUM(CASE WHEN tipo_volume = 'locale' AND vhost <> hostname THEN dimensione END)::BIGINT AS fl
            FROM uv GROUP BY 1),
     lv AS (SELECT hostname_nodo AS hostname, SUM(dimensione)::BIGINT AS local_kb FROM volumi_locali GROUP BY 1)
SELECT n.hostname, COALESCE(lv.local_kb, 0) AS local_kb, COALESCE(mt.ml, 0) AS mounted_local_kb,
       COALESCE(mt.mg, 0) AS mounted_global_kb, COALESCE(mt.md, 0) AS mounted_distributed_kb,
       COALESCE(mt.fl, 0) AS foreign_local_kb
FROM (SELECT DISTINCT hostname FROM nodi) n LEFT JOIN lv USING (hostname) LEFT JOIN mt USING (hostname)
"""


def unmounted_local_volumes(cat: Catalog) -> DataFrame:
    """Local volumes that no container on their own node mounts: storage that could be reclaimed.

    One row per volumi_locali row for which no 'locale' mount comes from a container row placed
    on the volume's node. mounts_elsewhere counts the 'locale' mount rows naming the volume from
    anywhere else (containers on other nodes, without a host, or not exported), which the
    placement rule forbids. Mounts are reduced to distinct (volume, host) pairs before they meet
    the volumes, so a volume mounted by many containers costs one row per node.
    """
    mounts = cat["montaggi"].where(F.col("tipo_volume") == "locale").select(*CONTAINER_KEY, "nome_volume")
    hosts = (
        cat["containers"]
        .where(F.col("hostname_nodo").isNotNull())
        .select(
            F.col("nome").alias("container_nome"),
            F.col("nome_servizio").alias("container_nome_servizio"),
            "hostname_nodo",
        )
    )
    used_on = mounts.join(hosts, list(CONTAINER_KEY)).select(F.col("nome_volume").alias("nome"), "hostname_nodo").distinct()
    volumes = cat["volumi_locali"].select("hostname_nodo", "nome", "dimensione")
    unmounted = volumes.join(used_on, ["nome", "hostname_nodo"], "left_anti")
    anywhere = mounts.groupBy(F.col("nome_volume").alias("nome")).agg(F.count(F.lit(1)).alias("mounts_elsewhere"))
    return unmounted.join(anywhere, "nome", "left").select(
        "hostname_nodo", "nome", "dimensione", F.coalesce("mounts_elsewhere", F.lit(0).cast("long")).alias("mounts_elsewhere")
    )


UNMOUNTED_LOCAL_VOLUMES_SQL = """
WITH h AS (SELECT DISTINCT nome, nome_servizio, hostname_nodo FROM containers WHERE hostname_nodo IS NOT NULL),
     u AS (SELECT DISTINCT m.nome_volume, h.hostname_nodo FROM montaggi m
           JOIN h ON h.nome = m.container_nome AND h.nome_servizio = m.container_nome_servizio
           WHERE m.tipo_volume = 'locale')
SELECT v.hostname_nodo, v.nome, v.dimensione,
       (SELECT COUNT(*) FROM montaggi m WHERE m.tipo_volume = 'locale' AND m.nome_volume = v.nome) AS mounts_elsewhere
FROM volumi_locali v
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.nome_volume = v.nome AND u.hostname_nodo = v.hostname_nodo)
"""


def single_node_services(cat: Catalog, min_replicas: int = 2) -> DataFrame:
    """Replicated services whose placed containers all sit on one node: losing it stops them all.

    One row per distinct (service, declared replicas) with at least `min_replicas` replicas whose
    containers with a known host name exactly one node, with that node and the number of those
    containers. Containers without a host do not count as spread. Containers are first counted
    per (service, host) pair, so a service holding most of the containers costs one row per host;
    the pairs of services with a single host are then found by counting pairs per service. Only
    counters are aggregated, which keeps both steps in hash aggregation.
    """
    pairs = (
        cat["containers"]
        .where(F.col("hostname_nodo").isNotNull())
        .groupBy(F.col("nome_servizio").alias("nome"), "hostname_nodo")
        .agg(F.count(F.lit(1)).alias("containers"))
    )
    alone = pairs.groupBy("nome").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") == 1).select("nome")
    services = cat["servizi"].where(F.col("num_repliche") >= min_replicas).select("nome", "num_repliche").distinct()
    return (
        services.join(alone, "nome", "left_semi")
        .join(pairs, "nome")
        .select("nome", "num_repliche", "hostname_nodo", "containers")
    )


SINGLE_NODE_SERVICES_SQL = """
WITH h AS (SELECT nome_servizio AS nome, COUNT(DISTINCT hostname_nodo) AS nodes, MIN(hostname_nodo) AS hostname_nodo,
                  COUNT(*) AS containers
           FROM containers WHERE hostname_nodo IS NOT NULL GROUP BY 1)
SELECT s.nome, s.num_repliche, h.hostname_nodo, h.containers
FROM (SELECT DISTINCT nome, num_repliche FROM servizi WHERE num_repliche >= 2) s JOIN h USING (nome)
WHERE h.nodes = 1
"""
