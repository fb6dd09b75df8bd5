"""Benchmark decontamination with a distributed positional inverted index.

The index is split by documents, as in a search cluster: a shard holds, for every term, the positions
at which it stands in the shard's texts, laid end to end. A test set is sent to all shards. Each one
picks the rarest term of every test window, moves its postings back by the term's place in the item,
and checks the other terms only at these alignments. Texts are neither read again nor moved.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.

Defined cases: null and empty texts have no words; repeated test items and items without words are
allowed; items without an id count as hits but cannot be named; documents without a key or under one
key are judged each by itself; an empty table on either side gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.session import materialize

WINDOW = 10
#: A shard ends after this many words; a longer text has one to itself.
SHARD_WORDS = 500_000
#: Test items are sent to the shards in blocks of about this many words.
BLOCK_WORDS = 2_000_000

SHARD = "docs array<long>, keys array<long>, begins array<int>, sizes array<int>, terms array<string>, counts array<int>, positions array<int>"

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _shard(docs: list[int], keys: list[int | None], texts: list[list[bytes]], wanted: dict[bytes, int] | None) -> pa.RecordBatch:
    """One index row: postings grouped by term, positions counted through all texts of the shard.

    One position is left free behind each text, so that no phrase runs into the next one.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    numbers: dict[bytes, int] = {}
    if wanted is None:
        for text in texts:
            for word in text:
                numbers.setdefault(word, len(numbers))
    known = numbers if wanted is None else wanted
    ids = np.fromiter((known.get(w, -1) for text in texts for w in text), dtype=np.int64, count=int(sizes.sum()))
    at = np.arange(len(ids)) + np.repeat(np.arange(len(texts)), sizes)
    kept = np.flatnonzero(ids >= 0)
    kept = kept[np.argsort(ids[kept], kind="stable")]
    found, counts = np.unique(ids[kept], return_counts=True)
    names = list(known)
    row = docs, keys, begins, sizes, [names[i].decode("utf-8", "replace") for i in found], counts, at[kept]
    kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32()
    columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind if x is keys else None).cast(kind)) for x, kind in zip(row, kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["docs", "keys", "begins", "sizes", "terms", "counts", "positions"])


def build_index(
    docs: DataFrame, terms: DataFrame | None = None, key: str = "doc_id", text: str = "text", numbered: bool = False
) -> DataFrame:
    """The shards of an index over all texts, with the postings of all terms or of those in `terms`.

    A vocabulary beyond BLOCK_WORDS is not sent out; the index then simply holds all terms. With `numbered`,
    texts are known by a number of their own instead of their key, which stays beside it in `keys`; write such
    an index before searching it, so that the numbers stay.
    """
    sent = None
    if terms is not None:
        few = terms.select("term").distinct().limit(BLOCK_WORDS + 1)
        if few.count() <= BLOCK_WORDS:
            sent = docs.sparkSession.sparkContext.broadcast({r.term.encode(): i for i, r in enumerate(few.collect())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value if sent else None
        docs, keys, texts, size = [], [], [], 0
        for batch in batches:
            for doc, own, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                docs.append(doc)
                keys.append(own)
                texts.append(words(body.as_py()))
                size += len(texts[-1])
                if size >= SHARD_WORDS or len(keys) >= SHARD_WORDS:
                    yield _shard(docs, keys, texts, wanted)
                    docs, keys, texts, size = [], [], [], 0
        if keys:
            yield _shard(docs, keys, texts, wanted)

    own = F.col(key).cast("long")
    doc = F.monotonically_increasing_id() if numbered else own
    return docs.select(doc.alias("doc"), own.alias("key"), F.col(text).alias("text")).mapInArrow(run, SHARD)


def item_terms(items: DataFrame, text: str = "text") -> DataFrame:
    """(item, length, place, term) for every word; items with the same words share one `item`."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    distinct = items.select(parts.alias("words")).distinct().filter(F.size("words") > 0)
    return distinct.select(F.sha2(F.array_join("words", " "), 256).alias("item"), F.size("words").alias("length"), F.posexplode("words").alias("place", "term"))


def item_names(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """(item, name): the ids behind each `item` of `item_terms`."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return items.filter(F.col(key).isNotNull()).select(F.sha2(F.array_join(parts, " "), 256).alias("item"), F.col(key).cast("string").alias("name")).distinct()


class _Items:
    """A block of test items as one run of words, and where each item begins in it."""

    def __init__(self, rows: list):
        self.names = [r.item for r in rows]
        self.words = [w for r in rows for w in r.words]
        self.sizes = np.array([len(r.words) for r in rows], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def numbered(self, terms: list[str]) -> np.ndarray:
        """Each word's number in a shard, or -1."""
        number = {t: i for i, t in enumerate(terms)}
        return np.fromiter((number.get(w, -1) for w in self.words), dtype=np.int64, count=len(self.words))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for size[0] numbers, then the same for the next ones."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def _anchors(items: _Items, ids: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Words, by their place in the block, that are the rarest of some window of their item."""
    seen = np.where(ids >= 0, counts[ids] if len(counts) else 0, 0)
    chosen = []
    for size in np.unique(np.minimum(items.sizes, window)):
        own = items.sizes == size if size < window else items.sizes >= window
        start = _ranges(items.begins[own], items.sizes[own] - size + 1)
        chosen.append(start + np.lib.stride_tricks.sliding_window_view(seen, size)[start].argmin(axis=1))
    places = np.unique(np.concatenate(chosen))
    return places[seen[places] > 0]


def _phrases(items: _Items, window: int, terms: list[str], counts: np.ndarray, positions: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """(item, first, last) of all matches in a shard whose texts take up `end` positions."""
    ids = items.numbered(terms)
    places = _anchors(items, ids, counts, window)
    first = np.cumsum(counts) - counts
    # The postings of each rarest term, moved back to where its item would begin.
    owner = np.searchsorted(items.begins, places, side="right") - 1
    size = counts[ids[places]]
    start = positions[_ranges(first[ids[places]], size)] - np.repeat(places - items.begins[owner], size)
    item, start = np.unique(np.stack([np.repeat(owner, size), start]), axis=1) if len(start) else (start, start)
    term_at = np.full(end + 1, -2, dtype=np.int64)
    term_at[positions] = np.repeat(np.arange(len(counts)), counts)
    out = []
    for part in np.array_split(np.arange(len(item)), max(1, len(item) // 20_000)):
        size = items.sizes[item[part]] + 1
        at, word = _ranges(start[part], size), _ranges(items.begins[item[part]], size)
        last = np.cumsum(size) - 1
        equal = (at >= 0) & (at < end)
        equal[last] = False
        equal[equal] = term_at[at[equal]] == ids[word[equal]]
        edge = np.diff(equal.astype(np.int8), prepend=0)
        opened, closed = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        of = item[part][np.searchsorted(last, opened)]
        long = closed - opened >= np.minimum(items.sizes[of], window)
        out.append(np.stack([of[long], at[opened[long]], at[closed[long] - 1]]))
    return tuple(np.concatenate(out, axis=1)) if out else (item, start, start)


def _nearby(items: _Items, reach: int, terms: list[str], counts: np.ndarray, positions: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """(item, position, position) of each item's rarest term with all others within `reach` words."""
    ids, ends, out = items.numbered(terms), np.cumsum(counts), [np.zeros((3, 0), dtype=np.int64)]
    for item, (begin, size) in enumerate(zip(items.begins, items.sizes)):
        own = np.unique(ids[begin : begin + size])
        if own[0] < 0:
            continue
        own = own[np.argsort(counts[own], kind="stable")]
        at = positions[ends[own[0]] - counts[own[0]] : ends[own[0]]]
        text = np.searchsorted(begins, at, side="right") - 1
        low, high = np.maximum(at - reach, begins[text]), np.minimum(at + reach, np.append(begins, 2**40)[text + 1] - 2)
        near = np.ones(len(at), dtype=bool)
        for term in own[1:]:
            other = positions[ends[term] - counts[term] : ends[term]]
            near &= np.searchsorted(other, low) < np.searchsorted(other, high, side="right")
        out.append(np.stack([np.full(near.sum(), item), at[near], at[near]]))
    return tuple(np.concatenate(out, axis=1))


def _search(index: DataFrame, terms: DataFrame, match) -> DataFrame:
    """(item, doc, first, last) found by `match` in every shard, the items sent in blocks."""
    blocks = (terms.count() // BLOCK_WORDS) + 1
    whole = terms.groupBy("item").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "term"))), lambda x: x["term"]).alias("words"))
    found = None
    for block in range(blocks):
        rows = whole.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        part = _search_block(index, _Items(rows), match)
        found = part if found is None else found.union(part)
    return found


def _search_block(index: DataFrame, items: _Items, match) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        for batch in batches if items.names else ():
            for i in range(len(batch)):
                docs, _, begins, sizes, terms, counts, positions = (c[i].values for c in batch.columns)
                begins, counts, positions = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (begins, counts, positions))
                end = int(begins[-1] + sizes[-1].as_py())
                item, first, last = match(items, terms.to_pylist(), counts, positions, begins, end)
                doc = np.searchsorted(begins, first, side="right") - 1
                columns = [
                    pa.array([items.names[x] for x in item], pa.string()), docs.take(pa.array(doc)),
                    pa.array((first - begins[doc]).astype(np.int32)), pa.array((last - begins[doc]).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["item", "doc", "first", "last"])

    return index.mapInArrow(run, "item string, doc long, first int, last int")


def phrase_matches(index: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact matches (item, doc, first, last): word ranges of documents that repeat at least `window`
    consecutive words of an item, or all words of a shorter item."""
    return _search(index, terms, lambda items, names, counts, at, begins, end: _phrases(items, window, names, counts, at, end))


def proximity_matches(index: DataFrame, terms: DataFrame, reach: int = 20) -> DataFrame:
    """(item, doc, at): places of an item's rarest term with all its other terms within `reach` words."""
    found = _search(index, terms, lambda items, names, counts, at, begins, end: _nearby(items, reach, names, counts, at, begins))
    return found.select("item", "doc", F.col("first").alias("at"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its words, those inside matches of test items, and the sorted ids of these items."""
    terms = materialize(item_terms(items), "item-terms")
    index = materialize(build_index(docs, terms, key, text, numbered=True), "index")
    found = materialize(phrase_matches(index, terms, window), "matches")
    hit = (
        found.select("doc", F.explode(F.sequence("first", "last")).alias("at")).distinct()
        .groupBy("doc").agg(F.count("*").alias("n_hit"))
    )
    names = (
        found.select("doc", "item").distinct().join(item_names(items), "item")
        .groupBy("doc").agg(F.sort_array(F.collect_set("name")).alias("items"))
    )
    sizes = index.select(F.inline(F.arrays_zip("docs", "keys", "sizes"))).toDF("doc", "key", "n_words")
    return sizes.join(hit.join(names, "doc", "left"), "doc", "left").select(
        F.col("key").alias(key),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten words or more of a benchmark item."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return contamination(read("documents"), read("benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
