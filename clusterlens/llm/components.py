"""Connected components of a large graph, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.session import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge, the component being its smallest node.

    Each round points all larger neighbours of a node to its smallest neighbour, then all smaller
    ones. Paths shorten by a constant factor per round, and the edges never grow in number. Rounds
    are written to shared storage, so that a lost executor costs one round at most.
    """
    links = materialize(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct(), "links"
    )
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (
            both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(
            F.explode(
                F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")), F.struct("high", F.col("least").alias("low")))
            ).alias("link")
        ).select("link.*")
        links = materialize(small.filter("high > low").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.toDF("node", "component").union(roots.join(links, roots["node"] == links["high"], "left_anti"))
