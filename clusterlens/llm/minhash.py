"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with MinHash.

Every document keeps the least value of each of many universal hash functions over its shingles. The
values are cut into bands; documents that agree in a whole band share a bucket. With 40 bands of 6,
two documents at the limit of 0.8 miss each other in all of them once in 190,000 times.

Links are found in two steps, so that a group of copies is never expanded into all its pairs:

1. Each document of a bucket is compared with the bucket's first one, which joins most groups.
2. Buckets that still hold several groups are searched in full, but only between these groups, on the
   stored minima. A bucket of many documents is cut into blocks, and each pair of blocks is one task.

In both steps a pair has to pass an estimate from the minima and then the exact comparison of the full
shingle sets. The estimate lets pass all but one in several hundred pairs at the limit itself, and
practically all above it. Documents with equal sets are one node from the start.

Defined cases: texts that are null, empty or blank have no shingles, link with nothing and are kept; a
text of fewer words than a shingle is one shingle; rows that share an id count as one document; rows
without an id are kept unless an equal text has one, and have no component otherwise; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.components import components
from clusterlens.session import materialize

BANDS, ROWS = 40, 6
BLOCK = 1024
#: Pairs whose minima agree less than this below the limit are not compared in full: three standard errors.
MARGIN = 0.078

_DRAWS = np.random.default_rng(20).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
_FACTOR, _OFFSET = _DRAWS[0] | np.uint32(1), _DRAWS[1]
_MIX = np.random.default_rng(21).integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; only the letters A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    n = len(words) - size + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for at in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + n]
    return np.unique(mixed)


def minima(values: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a shingle set."""
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    keys = (values >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 256):
        np.minimum(least, (_FACTOR[:, None] * keys[None, at : at + 256] + _OFFSET[:, None]).min(axis=1), out=least)
    return least


def sketches(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """(id, n_shingles, same, buckets, signature): `same` is equal for equal shingle sets."""
    numbers = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, same, buckets, signatures = [], [], [], []
            for value in batch.column(1):
                found = shingles(value.as_py(), size)
                least = minima(found)
                counts.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()))
                buckets.append((least.reshape(BANDS, ROWS).astype(np.uint64) @ _MIX + numbers).view(np.int64) if len(found) else None)
                signatures.append(least.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "same", "buckets", "signature"],
            )

    schema = "id long, n_shingles long, same binary, buckets array<long>, signature binary"
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """One row of minima per document; two bytes of each are kept."""
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column), dtype=np.uint16).reshape(-1, BANDS * ROWS)


def _likely(pairs: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose minima agree often enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (_matrix(batch.column(2)) == _matrix(batch.column(3))).mean(axis=1) >= least
                yield batch.select([0, 1]).filter(pa.array(near))

    left = signatures.select(F.col("node").alias("a"), F.col("signature").alias("s"))
    right = signatures.select(F.col("node").alias("b"), F.col("signature").alias("t"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "s", "t").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough, compared in whole numbers."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    union = F.size("x") + F.size("y") - F.col("common")
    return both.filter(F.col("common") * 100 >= union * round(similarity * 100)).select("a", "b")


def _between_groups(members: DataFrame, least: float, similarity: float) -> DataFrame:
    """Links within buckets between different groups, each from the first band that both texts share.

    Pairs are compared in full where they are found: a group of texts just below the limit would
    otherwise send most of its pairs on.
    """
    percent = round(similarity * 100)

    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common * 100 >= (len(x) + len(y) - common) * percent

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        largest = cell["grp"].mode().iloc[0]
        cell = cell.sort_values("grp", key=lambda g: g == largest, kind="stable")
        node, group, block = (cell[c].to_numpy() for c in ("node", "grp", "block"))
        sets = cell["shingles"].to_numpy()
        prints, band, out = _matrix(cell["signature"]), int(cell["band"].iloc[0]), []
        for i in range(int((group != largest).sum())):
            apart = group[i + 1 :] != group[i]
            if cell["low"].iloc[0] != cell["high"].iloc[0]:
                apart &= block[i + 1 :] != block[i]
            others = i + 1 + np.flatnonzero(apart)
            same = prints[others] == prints[i]
            likely = np.count_nonzero(same, axis=1) >= least * BANDS * ROWS
            others, same = others[likely], same[likely, : band * ROWS].reshape(int(likely.sum()), band, ROWS)
            out += [(node[i], node[k]) for k in others[~same.all(axis=2).any(axis=1)] if linked(sets[i], sets[k])]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    cells = cells.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    keys = ["bucket", "low", "high"]
    dealt = cells.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    return dealt.groupBy(*keys).applyInPandas(search, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, size: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_shingles, component_id, kept): the component is the smallest key that links lead to."""
    least = similarity - MARGIN
    drawn = materialize(sketches(docs, size, key, text), "sketches")
    filled = drawn.filter("n_shingles > 0")
    nodes = materialize(
        filled.groupBy("same").agg(F.min("id").alias("node"), F.any_value("buckets").alias("buckets"), F.any_value("signature").alias("signature")),
        "nodes",
    )
    placed = nodes.filter("node IS NOT NULL").select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    members = materialize(placed.join(shared.select("bucket", "first"), "bucket"), "members")
    compared = members.select("node").distinct()
    signatures = materialize(nodes.join(compared, "node", "left_semi").select("node", "signature"), "signatures")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), size).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["node", "shingles"])

    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")).join(compared, "node", "left_semi")
    sets = materialize(texts.mapInArrow(hashed, "node long, shingles array<long>"), "shingle-sets")

    stars = members.filter("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_confirmed(_likely(stars, signatures, least), sets, similarity), "star-links")
    grouped = members.join(components(links), "node", "left").select("bucket", "band", "node", F.coalesce("component", "node").alias("grp"))
    mixed = grouped.groupBy("bucket").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("n")).filter("low < high")
    open_members = grouped.join(mixed.select("bucket", "n"), "bucket").join(signatures, "node").join(sets, "node")
    further = materialize(_between_groups(open_members, least, similarity), "further-links")

    found = components(links.union(further))
    groups = nodes.join(found, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return drawn.join(groups, "same", "left").select(
        F.col("id").alias(key), "n_shingles", own.alias("component_id"), F.coalesce(F.col("id") == own, own.isNull()).alias("kept")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: two-word shingles, four fifths or more in common."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=2)
