"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A tree node holds a vantage fingerprint and a radius: fingerprints within the radius go inside, the
others outside. By the triangle inequality two fingerprints `r` bits apart can only be separated
when one lies within `r` bits of the boundary, so only those are also shown to the other side. The
leaves are shards that executors search exactly.

Distances in Hamming space crowd around their median, so the bits are dealt to several trees: two
fingerprints within `r` bits are within `r // trees` bits on the part of at least one tree. Each
tree then needs the smaller radius and shows far fewer fingerprints to both sides.

Equal fingerprints are one node from the start and each shard returns a spanning set of links, so
neither copies nor dense groups are ever expanded into pairs.

Defined cases: texts that are null, empty or blank have no words and the fingerprint zero, and are
linked like any other; repeated rows are repeated in the result; extra columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.components import components
from clusterlens.session import materialize

LEAF = 4096
#: Shards of more fingerprints than this, visitors included, are split again where they are searched.
LARGE = 16 * LEAF
SAMPLE = 1_000_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles: a bit is set if over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    line, last = b" ".join(words), (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle + 1)
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:n], last[min(shingle, len(words)) - 1 :])], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, fingerprint long")


class Tree:
    """A vantage-point tree over the bits in `mask`, kept as arrays: children of i are 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, mask: int, reach: int, depth: int):
        self.mask, self.reach, self.depth = np.uint64(mask), reach, depth
        self.vantage = np.zeros(2**depth - 1, dtype=np.uint64)
        self.radius = np.zeros(2**depth - 1, dtype=np.int64)
        parts = {0: sample}
        for node in range(2**depth - 1):
            part = parts.pop(node)
            if len(part):
                self._split(node, part)
            near = self._distance(part, np.full(len(part), node)) <= self.radius[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[near], part[~near]

    def _split(self, node: int, part: np.ndarray) -> None:
        """Of a few vantage points, the one that halves the sample with the emptiest boundary."""
        best = None
        for vantage in part[np.linspace(0, len(part) - 1, 8).astype(int)]:
            d = np.bitwise_count((part ^ vantage) & self.mask)
            counts = np.bincount(d, minlength=66 + self.reach)
            inside = np.cumsum(counts)
            for radius in {max(0, int(np.median(d)) - k) for k in (0, 1)}:
                uneven = abs(2 * inside[radius] / len(part) - 1)
                crossing = counts[max(0, radius - self.reach + 1) : radius + self.reach + 1].sum() / len(part)
                cost = crossing * (self.reach > 0) + uneven
                if best is None or cost < best[0]:
                    best = cost, vantage, radius
        _, self.vantage[node], self.radius[node] = best

    def _distance(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage[node]) & self.mask).astype(np.int64)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index, leaf, home): each point's own leaf, and the leaves that it must also be shown to."""
        index, node, home = np.arange(len(points)), np.zeros(len(points), dtype=np.int64), np.ones(len(points), dtype=bool)
        for _ in range(self.depth):
            beyond = self._distance(points[index], node) - self.radius[node]
            inside = beyond <= 0
            # One of two separated neighbours has to cross: of those at home, the inner one does.
            cross = np.where(inside, beyond + self.reach > 0, ~home & (beyond - self.reach <= 0))
            own, other = 2 * node + np.where(inside, 1, 2), 2 * node + np.where(inside, 2, 1)
            index = np.concatenate([index, index[cross]])
            node = np.concatenate([own, other[cross]])
            home = np.concatenate([home, np.zeros(int(cross.sum()), dtype=bool)])
        return index, node - (2**self.depth - 1), home


def _spanning_links(points: np.ndarray, n_home: int, nodes: np.ndarray, distance: int) -> np.ndarray:
    """For each point the smallest node it reaches through pairs within `distance`.

    The first `n_home` points are at home; pairs of two visitors are left to other shards.
    """
    label = np.arange(len(points))
    step = max(1, (1 << 22) // max(1, n_home))
    for at in range(0, len(points), step):
        near = np.bitwise_count(points[at : at + step, None] ^ points[None, :n_home]) <= distance
        a, b = np.nonzero(near)
        a += at
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = label[label]
                if (up == label).all():
                    break
                label = up
    least = np.full(len(points), np.iinfo(np.int64).max)
    np.minimum.at(least, label, nodes)
    return least[label]


def _search(tree: Tree | None, prints: np.ndarray, home: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) within a shard, which a tree may split further."""
    if tree is None:
        order = np.argsort(~home, kind="stable")
        prints, ids = prints[order], ids[order]
        found = _spanning_links(prints, int(home.sum()), ids, distance)
        linked = found != ids
        return ids[linked], found[linked]
    index, leaf, at_home = tree.route(prints)
    order = np.argsort(leaf, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1)
    links = [_search(None, prints[index[p]], at_home[p], ids[index[p]], distance) for p in parts]
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def near_links(nodes: DataFrame, distance: int = 2, trees: int = 2) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints joined by steps of at most `distance` bits.

    `nodes` holds (node, fingerprint) with distinct fingerprints. The trees are fitted on a sample of
    at most SAMPLE fingerprints, eight per shard; every fingerprint is then placed and searched. Shards
    that are still large then, as in very large corpora, are split further by a tree of their own.
    """
    spark = nodes.sparkSession
    depth = max(0, math.ceil(math.log2(max(1, nodes.count()) / LEAF)))
    depth = min(depth, int(math.log2(SAMPLE / 8)))
    drawn = nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(max(4096, 8 * 2**depth)).collect()
    sample = np.array([r[0] for r in drawn], dtype=np.int64).view(np.uint64)
    masks = [sum(1 << bit for bit in range(64) if bit * trees // 64 == t) for t in range(trees)]
    forest = spark.sparkContext.broadcast([Tree(sample, mask, distance // trees, depth) for mask in masks])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for t, tree in enumerate(forest.value):
                index, leaf, home = tree.route(prints.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * trees + t), pa.array(home), pa.array(ids[index]), pa.array(prints[index])],
                    names=["shard", "home", "node", "fingerprint"],
                )

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        prints = shard["fingerprint"].to_numpy().view(np.uint64)
        deeper, tree = math.ceil(math.log2(len(shard) / LARGE)), None
        if deeper > 0:
            drawn = np.random.default_rng(0).choice(prints, min(len(prints), max(4096, 8 * 2**deeper)), replace=False)
            tree = Tree(drawn, masks[int(shard["shard"].iloc[0]) % trees], distance // trees, deeper)
        a, b = _search(tree, prints, shard["home"].to_numpy(), shard["node"].to_numpy(), distance)
        return pd.DataFrame({"a": a, "b": b})

    placed = nodes.select("node", "fingerprint").mapInArrow(place, "shard long, home boolean, node long, fingerprint long")
    return placed.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, trees: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id): the component is the smallest key that links lead to."""
    prints = materialize(fingerprints(docs, shingle, key, text), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "nodes")
    found = components(near_links(nodes, distance, trees))
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, two bits or fewer apart."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
