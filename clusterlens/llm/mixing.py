"""Mixing sources to target weights by proportionate-fair scheduling, in DataFrame functions only.

Every source is cut into blocks of equal length. With a share of w in the whole, block j of a source,
counting from 0, may not start before slot floor(j / w) and must be placed before slot
ceil((j + 1) / w). Taking the released block with the earliest deadline in each slot keeps every
source within one block of its target at all times, however long the corpus is. The schedule has one
row per block, and every document finds the slot of its block by a join.

Every row is kept, exactly once. When a source runs out, the others keep their weights towards each
other, and slots for which none of them is due stay empty. Ordering by `slot`, then `block_offset`
gives the mixed corpus.

Defined cases: a null text has length zero; rows without a source form a source of their own;
repeated rows are kept; a source without a given weight is refused rather than dropped; clashing
columns are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlens.session import materialize

ROWS_PER_BUCKET = 50_000
#: Blocks hold a million characters, or more where the corpus would have more than this many.
BLOCKS = 200_000
#: Weights are taken as whole numbers of this many parts: after a billion slots, that is a thousandth of a block.
PARTS = 10**12
#: Blocks are placed in strides, so that the growing list of places is seldom copied, and written in runs of strides.
STRIDE = 1000
STRIDES = 500
#: A schedule of up to this many blocks is sent to all executors instead of moving the texts.
SENT_BLOCKS = 500_000


def size_weights(docs: DataFrame, power: float = 0.7, source: str = "source", text: str = "text") -> DataFrame:
    """A weight per source that grows with its length to `power`: below 1, small sources gain."""
    size = F.sum(F.length(F.coalesce(F.col(text), F.lit("")))).cast("double")
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.greatest(size, F.lit(1.0)), F.lit(power)).alias("weight"))


def block_slots(sources: DataFrame) -> DataFrame:
    """(source, block, slot) for every block; `sources` holds (source, weight, blocks).

    Sources are expected to be a list that someone weighs, thousands at most: blocks are placed one
    after the other by a fold in a single row, which takes a step for each block.
    """
    total = sources.agg(F.sum("weight").alias("total"))
    parts = sources.crossJoin(F.broadcast(total)).select(
        "source",
        F.greatest(F.lit(1), F.round(F.col("weight") / F.col("total") * PARTS)).cast("long").alias("part"),
        F.col("blocks").cast("long").alias("blocks"),
    )
    whole = F.col("whole")

    def due(source: Column, block: Column, release: Column, rest: Column) -> Column:
        """When a block may be placed, `rest` being what rounding took off its release; null after the last block."""
        return F.when(
            block < source["blocks"],
            F.struct(
                block.alias("block"),
                release.alias("release"),
                rest.alias("rest"),
                (release + F.ceil((rest + whole) / source["part"])).alias("deadline"),
            ),
        )

    def after(source: Column, w: Column) -> Column:
        reached = w["rest"] + whole
        return due(source, w["block"] + 1, w["release"] + F.floor(reached / source["part"]), reached % source["part"])

    def named(value: Column, use: Callable[[Column], Column]) -> Column:
        """`use` of a value that is worked out once, by way of a one-element transform."""
        return F.get(F.transform(F.array(value), use), 0)

    def place(state: Column, _: Column) -> Column:
        # With none released, the next slot that counts is the earliest release.
        ready = F.transform(
            state["due"],
            lambda w, i: F.when(w.isNotNull(), F.struct(F.greatest(w["release"], state["slot"]).alias("slot"), w["deadline"], i.alias("i"))),
        )
        return named(
            F.struct(F.array_min(ready).alias("next"), state["due"].alias("due"), state["picks"].alias("picks")),
            lambda s: F.struct(
                F.transform(s["due"], lambda w, i: F.when(i == s["next"]["i"], after(F.get("sources", i), w)).otherwise(w)).alias("due"),
                (s["next"]["slot"] + 1).alias("slot"),
                F.concat(
                    s["picks"],
                    F.array(F.struct(s["next"]["i"].alias("i"), F.get(s["due"], s["next"]["i"])["block"].alias("block"), s["next"]["slot"].alias("slot"))),
                ).alias("picks"),
            ),
        )

    picks = "array<struct<i:int,block:bigint,slot:bigint>>"

    def stride(state: Column, k: Column) -> Column:
        steps = F.sequence(F.lit(1).cast("long"), F.least(F.lit(STRIDE), F.col("left") - k * STRIDE))
        start = F.struct(state["due"].alias("due"), state["slot"].alias("slot"), F.array().cast(picks).alias("picks"))
        return named(
            F.aggregate(steps, start, place),
            lambda s: F.struct(s["due"], s["slot"], F.concat(state["picks"], F.array(s["picks"])).alias("picks")),
        )

    zero = F.lit(0).cast("long")
    run = parts.agg(
        F.sort_array(F.collect_list(F.struct("source", "part", "blocks"))).alias("sources"),
        F.sum("part").alias("whole"),
        F.sum("blocks").alias("left"),
    ).withColumns({"due": F.transform("sources", lambda s: due(s, zero, zero, zero)), "slot": zero})
    out = None
    while True:
        # Numbers of strides count from 0; the last may be shorter.
        strides = F.sequence(zero, F.least(F.lit(STRIDES), F.ceil(F.col("left") / STRIDE)) - 1)
        start = F.struct("due", "slot", F.array().cast(f"array<{picks}>").alias("picks"))
        done = run.filter("left > 0").select("sources", "whole", "left", F.aggregate(strides, start, stride).alias("end"))
        done = materialize(done.select("sources", "whole", (F.col("left") - STRIDES * STRIDE).alias("left"), "end.*"), "block-slots")
        placed = done.select("sources", F.explode(F.flatten("picks")).alias("pick")).select(
            F.get("sources", F.col("pick.i"))["source"].alias("source"), "pick.block", "pick.slot"
        )
        out = placed if out is None else out.union(placed)
        run = done.drop("picks")
        if run.filter("left > 0").isEmpty():
            return out


def mix(
    docs: DataFrame,
    weights: DataFrame,
    block_chars: int | None = None,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add `block`, `block_offset` and `slot` to every row; `weights` holds (source, weight).

    A source is numbered through without gathering it in one place: rows are summed within hashed
    buckets of bounded size, and the totals of the buckets before are added. Without `block_chars`,
    blocks grow with the corpus beyond BLOCKS million characters, so that the schedule, which is worked
    out block by block, stays short.
    """
    rows = docs.drop("block", "block_offset", "slot").withColumn("_chars", F.length(F.coalesce(F.col(text), F.lit(""))).cast("long"))
    rows = rows.withColumn("_source", F.struct(F.col(source).alias("name")))
    sizes = materialize(rows.groupBy("_source").agg(F.sum("_chars").alias("chars"), F.count("*").alias("n_rows")), "source-sizes")
    n_rows, n_chars, n_sources = sizes.agg(F.sum("n_rows"), F.sum("chars"), F.count("*")).first()
    block_chars = block_chars or max(1_000_000, -(-(n_chars or 0) // BLOCKS))
    buckets = (n_rows or 0) // ROWS_PER_BUCKET + 1
    # The text takes part, as rows without a key, or under one, would all share a bucket otherwise.
    rows = rows.withColumn("_order", F.xxhash64(key, text))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("_order"), F.lit(buckets)))
    within = Window.partitionBy("_source", "_bucket").orderBy("_order", key, text).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy("_source", "_bucket").agg(F.sum("_chars").alias("_total"))
        .select("_source", "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    )
    at = F.col("_before") + F.coalesce(F.col("_within"), F.lit(0))
    placed = (
        rows.withColumn("_within", F.sum("_chars").over(within))
        .join(totals, ["_source", "_bucket"])
        .withColumns({"block": F.floor(at / block_chars).cast("long"), "block_offset": (at % block_chars).cast("long")})
    )
    # Sources that have a weight but no rows keep their share of the slots, which stay free for the others.
    given = weights.select(F.struct(F.col("source").alias("name")).alias("_source"), "weight")
    missing = F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce(F.col("_source.name").cast("string"), F.lit("null"))))
    sources = sizes.join(given, "_source", "full").select(
        F.col("_source.name").alias("source"),
        F.when(F.col("weight").isNull(), missing.cast("double")).otherwise(F.col("weight")).alias("weight"),
        F.coalesce(F.floor(F.col("chars") / block_chars) + 1, F.lit(0)).alias("blocks"),
    )
    slots = block_slots(sources).select(F.struct(F.col("source").alias("name")).alias("_source"), "block", "slot")
    if (n_chars or 0) // block_chars + n_sources <= SENT_BLOCKS:
        slots = F.broadcast(slots)
    return placed.join(slots, ["_source", "block"], "left").select(
        *[c for c in docs.columns if c not in ("block", "block_offset", "slot")], "block", "block_offset", "slot"
    )



def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mix that weighs sources by their length to the power 0.7."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, size_weights(docs)).drop("text")
