"""The trie of conversation prefixes: how often beginnings are shared, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that start with it.
Sums over subtrees are found by time-forward processing: nodes are sorted by reverse level order, and
each passes its totals to its parent through a priority queue that spills to disk. This happens in
three tiers, none of which needs the whole trie in one place:

1. Nodes of a single member form unbranched paths. Their totals follow from their depth alone.
2. Nodes of several members are dealt to shards by the subtree they stand in. A subtree hangs below a
   wide node and has at most as many members as the limit between narrow and wide.
3. The shard roots' totals are added up per parent and passed on among the wide nodes. The limit grows
   with the table, so that there are never more than WIDE_NODES of them.

Nodes are known by their depth and a 128-bit digest of their turns, built up from digests of the single
turns and their places. The digest of a prefix is therefore a running value that can be computed for
parts of a conversation at once: rows are range-partitioned in order, and a conversation that holds a
large share of all turns is spread over many partitions.

Defined cases: turns are ordered by number, then role and text; missing numbers come first; missing
roles and texts are empty text, which is a turn like any other; repeated rows are repeated turns; turns
without a conversation id are ignored; extra columns are ignored; without conversations there is no node.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.session import materialize

WIDE_NODES = 100_000
LEAST_WIDE = 1000
QUEUE = 1_000_000
TEXT = 1 << 16
NODE = ["depth", "p", "q"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation, counted from one."""
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["conv_id", "turn", "role", "text"]
    sorted_turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_turns.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.expr("row >> 33")), "turns"
    )
    return numbered.join(_before(numbered, F.count("*"), F.sum), ["conv_id", "part"]).select(
        "conv_id", (F.col("row") - F.col("first") + F.coalesce("before", F.lit(0)) + 1).alias("place"), "role", "text"
    )


def _before(rows: DataFrame, total, fold) -> DataFrame:
    """Per conversation and partition: its first row there, and the total of its earlier partitions."""
    parts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), total.alias("total"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("conv_id", "part", "first", fold("total").over(earlier).alias("before"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, p, q, up_p, up_q, bytes, last): each turn with the digests of the prefixes that end with it and before it."""
    hashed = materialize(
        turns.select(
            "conv_id",
            F.col("place").alias("depth"),
            F.xxhash64(F.lit(1), "place", "role", "text").alias("p"),
            F.xxhash64(F.lit(2), "text", "role", "place").alias("q"),
            F.octet_length("text").cast("long").alias("bytes"),
            # Long conversations are cut, so that no task has to run through all their turns.
            F.expr("place DIV 65536").alias("part"),
        ),
        "turn-digests",
    )
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("p").alias("p"), F.bit_xor("q").alias("q"), F.max("depth").alias("end"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    parts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.bit_xor("p").over(earlier), F.lit(0)).alias("before_p"),
        F.coalesce(F.bit_xor("q").over(earlier), F.lit(0)).alias("before_q"),
        F.max("end").over(whole).alias("length"),
    )
    running = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = hashed.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        "depth",
        F.col("p").alias("own_p"),
        F.col("q").alias("own_q"),
        F.bit_xor("p").over(running).bitwiseXOR(F.col("before_p")).alias("p"),
        F.bit_xor("q").over(running).bitwiseXOR(F.col("before_q")).alias("q"),
        "bytes",
        (F.col("depth") == F.col("length")).alias("last"),
    )
    return joined.select(
        "conv_id", "depth", "p", "q", F.expr("p ^ own_p").alias("up_p"), F.expr("q ^ own_q").alias("up_q"), "bytes", "last"
    )


class SpillingQueue:
    """A priority queue of tuples that keeps at most `limit` of them in memory.

    When it is full, its content is written in order to an unnamed temporary file of this task, from
    which it is read back one by one. Pushed tuples may come in any order.
    """

    def __init__(self, limit: int = QUEUE):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.limit:
            self._spill()
        heapq.heappush(self.heap, item)

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for item in sorted(self.heap):
            pickle.dump(item, run)
        run.seek(0)
        self.heap = []
        self._advance(run)

    def _advance(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def peek(self) -> tuple | None:
        return min((*self.heap[:1], *(run[0] for run in self.runs[:1])), default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, run = heapq.heappop(self.runs)
            self._advance(run)
            return item
        return heapq.heappop(self.heap)


TOTALS = "n_children long, n_leaves long, saved_tokens long"


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that arrive by reverse level order.

    A node's row holds what is known of children outside this partition: their number, members, leaves
    and savings. Members that neither end here nor stand in a counted child have a child of their own.
    """
    queue = SpillingQueue()
    for batch in batches:
        out = []
        for depth, p, q, up_p, up_q, n_convs, n_ends, size, children, members, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
            while (head := queue.peek()) and head[:3] <= (-depth, p, q):
                message = queue.pop()
                if message[:3] == (-depth, p, q):
                    children, members, leaves, saved = (
                        a + b for a, b in zip((children, members, leaves, saved), (1, *message[3:6]))
                    )
            single = n_convs - n_ends - members
            children += single
            leaves = leaves + single if children else 1
            saved += (n_convs - 1) * size
            out.append((depth, p, q, up_p, up_q, n_convs, children, leaves, saved))
            queue.push((1 - depth, up_p, up_q, n_convs, leaves, saved))
        names = [*NODE, "up_p", "up_q", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)


def _totals(nodes: DataFrame, partitions: int, *shard: str) -> DataFrame:
    """Subtree totals of nodes, each shard being complete below its roots."""
    dealt = nodes.repartition(partitions, *shard) if shard else nodes.repartition(1)
    rows = dealt.sortWithinPartitions(F.desc("depth"), "p", "q").select(
        *NODE, "up_p", "up_q", "n_convs", "n_ends", "bytes", "children", "members", "leaves", "saved"
    )
    return rows.mapInArrow(_forward, f"depth long, p long, q long, up_p long, up_q long, n_convs long, {TOTALS}")


def _end_digests(ends: DataFrame, partitions: int) -> DataFrame:
    """Per node the SHA-256 of the ids in `conv_id`, in order and comma-joined.

    Ids are first joined to pieces of about TEXT bytes in many partitions. Only these pieces meet per
    node, one after the other, since the digest of one long text cannot be computed in parts.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, ids, size = None, 0, [], 0
        for batch in batches:
            out = []
            for *node, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if node != key or size > TEXT:
                    if ids:
                        out.append((*key, first, ",".join(ids)))
                    key, first, ids, size = node, conv, [], 0
                ids.append(str(conv))
                size += len(ids[-1]) + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*NODE, "first", "ids"])
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, first, ",".join(ids))], names=[*NODE, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            out = []
            for *node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node != key:
                    if key:
                        out.append((*key, state.hexdigest()))
                    key, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*NODE, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], names=[*NODE, "ends_sha256"])

    schema = "depth long, p long, q long"
    joined = (
        ends.select(*NODE, "conv_id")
        .repartitionByRange(partitions, *NODE, "conv_id")
        .sortWithinPartitions(*NODE, "conv_id")
        .mapInArrow(pieces, f"{schema}, first long, ids string")
    )
    return joined.repartition(partitions, *NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digests, f"{schema}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    `turns` holds conv_id, turn, role and text. `conversations` may list all ids in `conv_id`, to count
    those without any turn as well. Nodes go by the smallest conversation that starts with them.
    `saved_tokens` adds up, over a node's subtree, the bytes that need not be stored or computed again
    when shared beginnings are kept once; `ends_sha256` covers the conversations that end at the node.
    """
    spark = turns.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(_prefixes(ordered_turns(turns)), "prefixes")
    ids = rows.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long"))).filter("conv_id IS NOT NULL").distinct()
    top = {"depth": F.lit(0).cast("long"), "p": F.lit(0).cast("long"), "q": F.lit(0).cast("long")}
    turnless = materialize(ids.join(rows.filter("depth = 1").select("conv_id"), "conv_id", "left_anti").withColumns(top), "turnless")
    below = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.min("up_p").alias("up_p"), F.min("up_q").alias("up_q"), F.min("bytes").alias("bytes"),
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").crossJoin(
        turnless.agg(F.count("*").alias("n_ends"))
    ).withColumns(top | {k: F.lit(None).cast("long") for k in ("up_p", "up_q")} | {"bytes": F.lit(0).cast("long")})
    nodes = materialize(below.unionByName(root), "nodes")

    limit = max(LEAST_WIDE, rows.count() // WIDE_NODES)
    none = {k: F.lit(0).cast("long") for k in ("children", "members", "leaves", "saved")}
    is_wide = (F.col("n_convs") > limit) | (F.col("depth") == 0)
    wide = materialize(nodes.filter(is_wide), "wide")
    # At most WIDE_NODES rows, plus the root: each of them has over `limit` turns of its own.
    wide_ids = F.broadcast(wide.select(*NODE))
    narrow = nodes.filter(~is_wide & (F.col("n_convs") > 1))
    entries = rows.join(wide_ids, NODE).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    entries = ids.join(entries, "conv_id", "left").select("conv_id", (F.coalesce("depth", F.lit(0)) + 1).alias("depth"))
    roots = entries.join(rows.select("conv_id", *NODE), ["conv_id", "depth"]).select("conv_id", F.col("p").alias("root_p"), F.col("q").alias("root_q"))
    shards = narrow.join(roots, "conv_id").withColumns(none)
    lower = materialize(_totals(shards, partitions, "root_p", "root_q"), "narrow-totals")

    parents = wide.select((F.col("depth") + 1).alias("depth"), F.col("p").alias("up_p"), F.col("q").alias("up_q"))
    handed = lower.join(F.broadcast(parents), ["depth", "up_p", "up_q"]).groupBy((F.col("depth") - 1).alias("depth"), F.col("up_p").alias("p"), F.col("up_q").alias("q")).agg(
        F.count("*").alias("children"), F.sum("n_convs").alias("members"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    upper = _totals(wide.join(handed, NODE, "left").fillna(0, ["children", "members", "leaves", "saved"]), partitions)

    ends = _end_digests(rows.filter("last").select(*NODE, "conv_id").unionByName(turnless), partitions)
    totals = lower.unionByName(upper).select(*NODE, "n_children", "n_leaves", "saved_tokens")
    above = nodes.filter("n_convs > 1").select((F.col("depth") + 1).alias("depth"), F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("conv_id").alias("parent"), is_wide.alias("_wide"))
    wide_above = F.broadcast(above.filter("_wide").drop("_wide").withColumnRenamed("parent", "wide_parent"))
    return (
        nodes.join(totals, NODE, "left")
        .join(ends, NODE, "left")
        .join(wide_above, ["depth", "up_p", "up_q"], "left")
        .join(above.filter("NOT _wide").drop("_wide"), ["depth", "up_p", "up_q"], "left")
        .select(
            "conv_id",
            "depth",
            # A parent with a single member has the same one.
            F.when(F.col("depth") > 0, F.coalesce("wide_parent", "parent", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", 1 - F.col("n_ends")).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
