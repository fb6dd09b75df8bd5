"""What containers share through volumes: groups to back up together, and how far data can travel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.catalog import Catalog
from clusterlens.operators.mounts import volumes_by_kind
from clusterlens.schema import CONTAINER_KEY
from clusterlens.session import materialize

VOLUME = ["tipo_volume", "nome_volume"]


def _may(place: int, mode: str) -> Column:
    """Whether a mount's permissions have `mode` at `place`."""
    return F.substring("permessi", place, 1) == mode


def _numbered(rows: DataFrame, number: str) -> DataFrame:
    """`rows` with a number each. They are written, so the numbers stay as they are; joins on them move
    far fewer bytes than joins on names."""
    return materialize(rows.withColumn(number, F.monotonically_increasing_id()), "numbered")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, grp) for every node of the (a, b) links: nodes have the same `grp`, one of them, if links join them.

    In each round every node moves onto the first of itself and its neighbours, in an order drawn anew, and
    its links move with it. About half of the nodes are left after a round even on long chains, so all
    rounds together cost little more than the first. Neighbours are compared before the shuffle, so a node
    with very many of them is no task of its own.
    """
    rounds: list[DataFrame] = []
    links = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    while not links.isEmpty():
        place = lambda node: F.xxhash64(node, F.lit(len(rounds)))
        near = links.union(links.select("b", "a")).groupBy("a").agg(F.min(place("b")).alias("first"), F.min_by("b", place("b")).alias("b"))
        moves = materialize(near.select(F.col("a").alias("node"), F.when(F.col("first") < place("a"), F.col("b")).otherwise(F.col("a")).alias("grp")), "moves")
        moved = links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b").where("to_a != to_b")
        links = materialize(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        rounds.append(moves)
    if not rounds:
        return links.toDF("node", "grp")
    groups = rounds.pop()
    while rounds:
        further = groups.toDF("grp", "last")
        groups = rounds.pop().join(further, "grp", "left").select("node", F.coalesce("last", "grp").alias("grp"))
    return groups


def backup_groups(cat: Catalog) -> DataFrame:
    """Every volume with the group that containers writing to several volumes tie it to.

    A container links each of its volumes to one of them, never all pairs.
    """
    volumes = volumes_by_kind(cat)
    names = _numbered(volumes.select("tipo_volume", "nome").distinct(), "node")
    written = cat["montaggi"].where(_may(2, "w")).select(*CONTAINER_KEY, "tipo_volume", F.col("nome_volume").alias("nome"))
    written = written.join(names, ["tipo_volume", "nome"]).select(*CONTAINER_KEY, F.col("node").alias("b"))
    links = written.withColumn("a", F.min("b").over(Window.partitionBy(*CONTAINER_KEY)))
    placed = names.join(connected_groups(links), "node", "left").select("tipo_volume", "nome", F.coalesce("grp", "node").alias("grp"))
    grouped = volumes.join(placed, ["tipo_volume", "nome"])
    sizes = grouped.groupBy("grp").agg(
        F.min(F.struct("tipo_volume", "nome")).alias("first"), F.count("*").alias("group_volumes"), F.sum("dimensione").alias("group_kb")
    )
    return grouped.join(sizes, "grp").select(
        "tipo_volume", "nome", F.col("first.tipo_volume").alias("group_tipo"), F.col("first.nome").alias("group_nome"), "group_volumes", "group_kb"
    )


def compromise_reach(cat: Catalog, services: list[str] | None = None) -> DataFrame:
    """Containers that data of the compromised services could reach, with the least number of steps.

    A breadth-first search by joins: each round takes the volumes that the newly reached containers write
    and no earlier one wrote, and then the containers that read these and were not reached before.
    Containers and volumes are numbered first, and rounds handle numbers alone.
    """
    mounts = cat["montaggi"].select(*CONTAINER_KEY, *VOLUME, _may(2, "w").alias("writes"), _may(1, "r").alias("reads"))
    volumes = _numbered(mounts.select(*VOLUME).distinct(), "volume")
    used = lambda how: F.collect_set(F.when(F.col(how), F.col("volume"))).alias(how)
    containers = _numbered(mounts.join(volumes, VOLUME).groupBy(*CONTAINER_KEY).agg(used("writes"), used("reads")), "container")
    writes, reads = (containers.select("container", F.explode(how).alias("volume")) for how in ("writes", "reads"))
    compromised = F.col("container_nome_servizio").isin(services if services is not None else ["edge-gateway"])
    frontier = materialize(containers.where(compromised).select("container", F.lit(0).alias("hops")), "reached")
    reached, spent = [frontier], []
    while not frontier.isEmpty():
        fresh = writes.join(frontier, "container", "left_semi").select("volume").distinct()
        if spent:
            fresh = fresh.join(reduce(DataFrame.union, spent), "volume", "left_anti")
        fresh = materialize(fresh, "volumes")
        found = reads.join(fresh, "volume", "left_semi").select("container").distinct()
        found = found.join(reduce(DataFrame.union, reached), "container", "left_anti")
        frontier = materialize(found.withColumn("hops", F.lit(len(reached))), "reached")
        reached.append(frontier)
        spent.append(fresh)
    return containers.join(reduce(DataFrame.union, reached), "container").select(*CONTAINER_KEY, "hops")
