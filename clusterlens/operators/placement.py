"""What depends on single nodes: where containers could move, and what a lost node takes with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.operators.generate import dense_index
from clusterlens.schema import CONTAINER_KEY

KEY = ["nome", "nome_servizio"]
BOUND_KINDS = ["locale", "distribuito"]


def _volume_hosts(cat: Catalog) -> DataFrame:
    """(tipo_volume, nome_volume, hostname): the nodes that hold a local or distributed volume."""
    local = cat["volumi_locali"].select(F.lit("locale").alias("tipo_volume"), F.col("nome").alias("nome_volume"), F.col("hostname_nodo").alias("hostname"))
    spread = cat["allocazioni_distribuite"].select(F.lit("distribuito").alias("tipo_volume"), "nome_volume", F.col("hostname_nodo").alias("hostname"))
    return local.unionByName(spread).where("hostname IS NOT NULL").distinct()


def _bound_volumes(cat: Catalog) -> DataFrame:
    """(nome, nome_servizio, tipo_volume, nome_volume): the volumes that tie a container to nodes."""
    mounts = cat["montaggi"].where(F.col("tipo_volume").isin(BOUND_KINDS))
    return mounts.select(*[F.col(c).alias(k) for c, k in zip(CONTAINER_KEY, KEY)], "tipo_volume", "nome_volume").distinct()


def evacuation_plan(cat: Catalog, hostnames: list[str] | None = None) -> DataFrame:
    """For every container on the nodes to empty: how many nodes could take it, and one of them.

    A node can take a container if it is ready and holds all its local and distributed volumes. Such
    nodes are found by counting, per container and node, how many of the volumes are there. Containers
    without such volumes fit everywhere; they and the open nodes are numbered, and each number takes the
    node of its remainder, which spreads them evenly without comparing containers with nodes.
    """
    leaving = F.col("hostname").isin(hostnames) if hostnames is not None else F.col("stato").isin("Down", "Drain")
    nodes = cat["nodi"].where("hostname IS NOT NULL").select("hostname", "stato", F.coalesce(leaving, F.lit(False)).alias("leaving"))
    emptied = nodes.where("leaving").select(F.col("hostname").alias("hostname_nodo")).distinct()
    ready = nodes.where(~F.col("leaving") & (F.col("stato") == "Ready")).select("hostname").distinct()
    moving = cat["containers"].join(emptied, "hostname_nodo", "left_semi").select(*KEY, "hostname_nodo").distinct()

    bound = _bound_volumes(cat).join(moving.select(*KEY).distinct(), KEY, "left_semi")
    needed = bound.groupBy(*KEY).agg(F.count("*").alias("needed"))
    open_hosts = _volume_hosts(cat).join(ready, "hostname", "left_semi")
    held = bound.join(open_hosts, ["tipo_volume", "nome_volume"]).groupBy(*KEY, "hostname").agg(F.count("*").alias("held"))
    fits = held.join(needed, KEY).where("held = needed").groupBy(*KEY).agg(
        F.count("*").alias("open_nodes"), F.min(F.struct(F.xxhash64("hostname", *KEY), "hostname"))["hostname"].alias("target")
    )
    tied = moving.join(needed, KEY).join(fits, KEY, "left").select(*KEY, "hostname_nodo", F.coalesce("open_nodes", F.lit(0)).alias("open_nodes"), "target")

    free = dense_index(moving.join(needed, KEY, "left_anti"), [*KEY, "hostname_nodo"]).drop("_size")
    numbered = dense_index(ready, ["hostname"]).select(F.col("_idx").alias("_node"), F.col("hostname").alias("target"))
    count = F.broadcast(ready.agg(F.count("*").alias("open_nodes")))
    dealt = free.crossJoin(count).withColumn("_node", F.expr("_idx % nullif(open_nodes, 0)"))
    dealt = dealt.join(numbered, "_node", "left").select(*KEY, "hostname_nodo", "open_nodes", "target")
    return tied.unionByName(dealt)


def _only_host(places: DataFrame, key: list[str]) -> DataFrame:
    """(*key, hostname) of what is found on one host alone."""
    hosts = places.groupBy(*key).agg(F.min("hostname").alias("hostname"), F.max("hostname").alias("_last"))
    return hosts.where("hostname = _last").drop("_last")


def node_loss_impact(cat: Catalog) -> DataFrame:
    """Per node: services that run nowhere else, volumes held nowhere else, and services that mount these."""
    running = cat["containers"].where((F.col("stato") == "running") & F.col("hostname_nodo").isNotNull())
    stopped = _only_host(running.select("nome_servizio", F.col("hostname_nodo").alias("hostname")), ["nome_servizio"])
    stopped = stopped.groupBy("hostname").agg(F.count("*").alias("stopped_services"))

    local = cat["volumi_locali"].select(F.lit("locale").alias("tipo_volume"), F.col("nome").alias("nome_volume"), "dimensione", F.col("hostname_nodo").alias("hostname"))
    places = cat["allocazioni_distribuite"].select("nome_volume", F.col("hostname_nodo").alias("hostname")).where("hostname IS NOT NULL")
    spread = cat["volumi_distribuiti"].select(F.lit("distribuito").alias("tipo_volume"), F.col("nome").alias("nome_volume"), "dimensione")
    lost = local.unionByName(spread.join(_only_host(places, ["nome_volume"]), "nome_volume")).distinct()
    volumes = lost.groupBy("hostname").agg(F.count("*").alias("lost_volumes"), F.sum("dimensione").alias("lost_kb"))

    mounted = cat["montaggi"].select("tipo_volume", "nome_volume", "container_nome_servizio").distinct()
    losing = mounted.join(lost, ["tipo_volume", "nome_volume"]).groupBy("hostname").agg(
        F.countDistinct("container_nome_servizio").alias("services_losing_data")
    )
    counts = ["stopped_services", "lost_volumes", "lost_kb", "services_losing_data"]
    out = cat["nodi"].select("hostname").distinct()
    for part in (stopped, volumes, losing):
        out = out.join(part, "hostname", "left")
    return out.select("hostname", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


NODE_LOSS_IMPACT_SQL = """
WITH r AS (SELECT nome_servizio, min(hostname_nodo) AS h FROM containers WHERE stato = 'running' AND hostname_nodo IS NOT NULL
           GROUP BY 1 HAVING count(DISTINCT hostname_nodo) = 1),
a AS (SELECT nome_volume, min(hostname_nodo) AS h FROM allocazioni_distribuite GROUP BY 1 HAVING count(DISTINCT hostname_nodo) = 1),
l AS (SELECT DISTINCT 'locale' AS k, nome, dimensione, hostname_nodo AS h FROM volumi_locali
      UNION ALL SELECT DISTINCT 'distribuito', nome, dimensione, h FROM volumi_distribuiti JOIN a ON a.nome_volume = nome),
m AS (SELECT h, count(DISTINCT container_nome_servizio) AS n FROM montaggi JOIN l ON k = tipo_volume AND nome = nome_volume GROUP BY 1)
SELECT hostname, (SELECT count(*) FROM r WHERE h = hostname) AS stopped_services,
       (SELECT count(*) FROM l WHERE h = hostname) AS lost_volumes,
       CAST(coalesce((SELECT sum(dimensione) FROM l WHERE h = hostname), 0) AS BIGINT) AS lost_kb,
       coalesce((SELECT n FROM m WHERE h = hostname), 0) AS services_losing_data
FROM (SELECT DISTINCT hostname FROM nodi)
"""
