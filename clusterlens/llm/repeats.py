"""Exact substring deduplication: every byte inside a string of `LENGTH` bytes that also starts earlier.

Windows of that length are far too many to compare one by one. They are compared in runs of neighbours,
in three steps from coarse to fine:

1. Each window is assigned to its anchor, the string of ANCHOR bytes in it with the smallest hash.
   Neighbours share an anchor and form a segment of some 30 windows; equal windows have equal anchors.
2. Segments are cut into cells of up to CELL windows at fixed distances to the anchor. What all windows
   of a cell have in common tells it from most others.
3. Cells are cut into single windows.

In each step, a run whose common part occurs nowhere else is done with, and one equal to an earlier run
is repeated as a whole. Only where one common part stands in different runs, at the edges of repeated
passages, does the first of each go on to the next step.

All comparisons group by hashes, with partial aggregation, and the runs of frequent parts are dealt over
several tasks where they are joined, so a passage found in a third of all documents is no heavier than
any other. Strings are told apart by hashes of 128 bits.

Defined cases: a null text counts as empty; matches never cross texts; texts are taken in the order of
their keys, those under one key in the order of their bytes, those without a key last; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.hot_keys import even_join, frequent_keys
from clusterlens.llm.storage import discard, settle

LENGTH = 100
ANCHOR = 40
CELL = 8
_BYTES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _joined(left: np.ndarray, right: np.ndarray, size: int, right_size: int) -> np.ndarray:
    """Hashes of strings made of a left part of `size` bytes and a right part that follows it."""
    n = len(right) - size
    return left[:n] * np.uint64(pow(_BASE, right_size, 2**64)) + right[size:]


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ANCHOR and of 64 bytes."""
    h = _BYTES[data]
    by_size = {1: h}
    for size in (1, 2, 4, 8, 16, 32):
        by_size[2 * size] = h = _joined(h, h, size, size)
    return _joined(by_size[32], by_size[8], 32, 8), by_size[64]


def _mixed(*parts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        out = (out ^ part.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def _whole(longer: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of all that the windows of each run cover, and of where their anchor is."""
    last = start + size - 1 + LENGTH - 64
    return _mixed(longer[start], longer[(start + last) // 2], longer[last], at - start, size)


def _spread(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes, the run of each member and its place there."""
    run = np.repeat(np.arange(len(size)), size)
    return run, np.arange(len(run)) - (np.cumsum(size) - size)[run]


def segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(part, whole, start, size, at): runs of windows that have the anchor at `at` in common."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    anchors, longer = _hashes(data)
    # The upper half of a mixed hash, then the place: the minimum is the leftmost smallest hash.
    least = (_mixed(anchors) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    reach, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[: size - reach], least[reach - size :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    count = np.diff(start, append=len(place))
    at = place[start]
    return anchors[at], _whole(longer, start, count, at), start, count, at


def cells(data: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The given segments, cut at multiples of CELL bytes before their anchors."""
    _, longer = _hashes(data)
    nearest = (at - start - size + 1) // CELL
    run, place = _spread((at - start) // CELL - nearest + 1)
    cell = nearest[run] + place
    common = at[run] - cell * CELL
    first = np.maximum(start[run], common - CELL + 1)
    count = np.minimum((start + size)[run], common + 1) - first
    part = _mixed(longer[common], longer[common + LENGTH - CELL + 1 - 64], cell)
    return part, _whole(longer, first, count, at[run]), first, count, at[run]


def windows(data: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The given cells, cut into single windows."""
    _, longer = _hashes(data)
    run, place = _spread(size)
    first = start[run] + place
    return _mixed(longer[first], longer[first + LENGTH - 64]), longer[first], first, np.ones_like(first), at[run]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def _runs(texts: DataFrame, cut: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """What `cut` makes of each text and, where `texts` lists some, of its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                given = [[]] * len(rows)
                if rows.num_columns > 2:
                    given = [[r.values.field(i).to_numpy().astype(np.int64) for i in range(3)] for r in rows.column(2)]
                found = [cut(_bytes(text.as_py()), *runs) for text, runs in zip(rows.column(1), given)]
                part, whole, start, size, anchor = (np.concatenate(x) for x in zip(*found))
                doc = np.repeat(rows.column(0).to_numpy(), [len(x[0]) for x in found])
                columns = [part.view(np.int64), whole.view(np.int64), doc, *(x.astype(np.int32) for x in (start, size, anchor))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["part", "whole", "doc", "start", "size", "at"])

    return texts.mapInArrow(run, "part long, whole long, doc long, start int, size int, at int")


def _compare(runs: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """The runs equal to an earlier one, and the first of those that differ but have a part in common."""
    shared = settle(runs.groupBy("part").agg(F.count("*").alias("n")).filter("n > 1"), f"{label}-parts")
    frequent = frequent_keys(shared, ["part"])
    found = settle(even_join(runs, shared.select("part"), ["part"], frequent), f"{label}-shared")
    first = settle(
        found.groupBy("part", "whole").agg(F.min(F.struct("doc", "start", "size", "at")).alias("first"), F.count("*").alias("n")),
        f"{label}-first",
    )
    again = first.filter("n > 1").select("part", "whole", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"))
    often = frequent_keys(first, ["part", "whole"])
    later = even_join(found, again, ["part", "whole"], often).filter("doc != first_doc or start != first_start").select("doc", "start", "size")
    later = settle(later, f"{label}-later")
    discard(found)
    discard(shared)
    differing = first.groupBy("part").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("part")
    return later, first.join(differing, "part").select("first.*")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(doc, start, size): runs of window starts whose windows all occur earlier; docs is (doc, text)."""
    repeated, differing = _compare(_runs(docs, segments), "segments")
    for cut in (cells, windows):
        listed = differing.groupBy("doc").agg(F.collect_list(F.struct("start", "size", "at")).alias("runs"))
        texts = docs.join(listed.hint("shuffle_hash"), "doc").select("doc", "text", "runs")
        later, differing = _compare(_runs(texts, cut), cut.__name__)
        repeated = repeated.union(later)
    return repeated


def _in_order(docs: DataFrame) -> DataFrame:
    """(doc, key, text) with a distinct number `doc` in the order of the keys: the key itself where that will do."""
    odd = docs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1 or key is null")
    if odd.isEmpty():
        return docs.withColumn("doc", F.col("key"))
    order = [F.col("key").asc_nulls_last(), F.col("text")]
    placed = docs.orderBy(*order).withColumn("doc", F.monotonically_increasing_id())
    return settle(placed, "numbered-texts")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): what is left of each text, as bytes."""
    texts = _in_order(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")))
    runs = repeated_starts(texts.select("doc", "text")).groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.slice(at, 500), []
                for text, runs in zip(part.column(1), part.column(2)):
                    data = _bytes(text.as_py())
                    if not runs.is_valid:
                        out.append((len(data), 0, 0, data.tobytes()))
                        continue
                    start, size = (runs.values.field(i).to_numpy() for i in (0, 1))
                    edges = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + size - 1 + LENGTH, -1)
                    removed = np.cumsum(edges[:-1]) > 0
                    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                    out.append((len(data), int(removed.sum()), spans, data[~removed].tobytes()))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(runs.hint("shuffle_hash"), "doc", "left").select("key", "text", "runs")
    return joined.mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
