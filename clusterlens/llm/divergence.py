"""How the sources of one language differ in their words: source against source, and the telling terms.

A group is one source within one language. Every term that enough documents of a language hold gets a
smoothed share in each group, in parts per billion. The divergence of a share p from a share q is
(p - q)^2 / q, in whole numbers, so that results never depend on the order of additions.

Both reports rank cells instead of terms. A cell is a pair of counts, such as (count in the group, count
in the language), with the number of terms that have it:

- Terms of a group: the divergence is evaluated once per cell, equal values are merged, and values are
  ranked by how many terms lie before them. Only the terms of values that reach the report are looked up.
- Pairs of sources: the cells are the two sources' counts. Terms that a source lacks are never listed.
  Their part of the sum follows from each source's own counts and the number of all terms.

Words are counted within each task before they are shuffled, so a source or a word that holds a large
share of the corpus is no heavier than another.

Defined cases: missing text, language and source are empty text; the groups of a language without any
kept term have a divergence of zero and no terms; repeated rows count as documents of their own; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlens.session import materialize

GROUP = ["lang", "source"]
COUNTED = 500_000

#: Every ASCII byte but the letters ends a term; capital letters become small ones.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents; an empty term stands for the group itself."""

    def rows(seen: dict) -> Iterator[pa.RecordBatch]:
        for group, (counts, held) in seen.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            numbers = [pa.array(list(n), pa.int64()) for n in (counts.values(), map(held.__getitem__, counts))]
            yield pa.RecordBatch.from_arrays([*(pa.array([g] * len(terms)) for g in group), terms, *numbers], names=[*GROUP, "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, new = defaultdict(lambda: (Counter({b"": 0}), Counter({b"": 0}))), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = text.as_py().encode().translate(_LETTERS).split()
                counts, held = seen[lang, source]
                before = len(counts)
                counts.update(words)
                held.update(set(words))
                new += len(counts) - before
                if new > COUNTED:
                    yield from rows(seen)
                    seen.clear()
                    new = 0
        yield from rows(seen)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    found = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / (total + terms)), in two steps so that no product grows too long."""
    whole = F.greatest(total + terms, F.lit(1))
    scaled = (count + 1) * 100_000
    return 1 + _div(scaled, whole) * 10_000 + _div(scaled % whole * 10_000, whole)


def divergence(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def telling_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Per group the terms that it holds more often than its language, by divergence."""
    cells = counts.groupBy(*GROUP, "n", "total").agg(F.count("*").alias("terms")).join(groups, GROUP)
    p = share(F.col("n"), F.col("size"), F.col("kept"))
    q = share(F.col("total"), F.col("lang_size"), F.col("kept"))
    cells = cells.withColumns({"p": p, "q": q}).filter("p > q").select(*GROUP, "n", "total", "terms", divergence(F.col("p"), F.col("q")).alias("value"))
    cells = materialize(cells, "cells")
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("at", F.row_number().over(ranked)).filter(F.col("at") <= top)
    before = F.coalesce(F.sum("terms").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).filter(F.col("before") < top).select(*GROUP, "value", "before")
    found = counts.join(cells.join(values, [*GROUP, "value"]).drop("terms"), [*GROUP, "n", "total"])
    within = F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("term"))
    found = found.withColumn("at", within).filter(F.col("at") <= top)
    return found.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", (F.col("before") + F.col("at")).alias("rank")).filter(
        F.col("rank") <= top
    )


def source_pairs(terms: DataFrame, counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source of a language every other one, by the divergence summed over all kept terms."""

    def side(name: str) -> DataFrame:
        own = groups.select("lang", F.col("source").alias(name), F.col("size").alias(f"{name}_size"), "kept")
        return own.withColumn(f"{name}_0", share(F.lit(0), F.col(f"{name}_size"), F.col("kept")))

    def at(name: str) -> Column:
        return share(F.col(f"{name}_n"), F.col(f"{name}_size"), F.col("kept"))

    def both_ways(cells: DataFrame, change) -> DataFrame:
        """Sums of `change(p, p0, q, q0)` over cells, with either source as the group."""
        a, a0, b, b0 = (F.col(c) for c in ("pa", "a_0", "pb", "b_0"))
        sums = cells.groupBy("lang", "a", "b").agg(
            F.sum(F.col("terms") * change(a, a0, b, b0)).alias("ab"), F.sum(F.col("terms") * change(b, b0, a, a0)).alias("ba")
        )
        way = lambda group, item, value: F.struct(F.col(group).alias("source"), F.col(item).alias("item"), F.col(value).alias("value"))
        return sums.select("lang", F.explode(F.array(way("a", "b", "ab"), way("b", "a", "ba"))).alias("way")).select("lang", "way.*")

    alike = terms.groupBy("lang", F.sort_array("places").alias("places")).agg(F.count("*").alias("terms"))
    firsts = alike.select("lang", "terms", "places", F.posexplode("places").alias("at", "x"))
    pairs = firsts.select("lang", "terms", "x", F.explode(F.slice("places", F.col("at") + 2, F.size("places"))).alias("y"))
    shared = pairs.groupBy("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), F.col("x.n").alias("a_n"), F.col("y.n").alias("b_n")).agg(
        F.sum("terms").alias("terms")
    )
    shared = shared.join(side("a").drop("kept"), ["lang", "a"]).join(side("b"), ["lang", "b"]).withColumns({"pa": at("a"), "pb": at("b")})
    f = divergence
    # Each source's own counts, as if the other lacked all its terms; shared terms then correct both.
    alone = counts.groupBy("lang", F.col("source").alias("a"), F.col("n").alias("a_n")).agg(F.count("*").alias("terms"))
    alone = alone.join(side("a").drop("kept"), ["lang", "a"]).join(side("b"), "lang").filter("a != b").withColumns({"pa": at("a"), "pb": F.col("b_0")})
    nothing = side("a").join(side("b").drop("kept"), "lang").filter("a < b").withColumns({"pa": F.col("a_0"), "pb": F.col("b_0"), "terms": F.col("kept")})
    parts = [
        both_ways(shared, lambda p, p0, q, q0: f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0)),
        both_ways(alone, lambda p, p0, q, q0: f(p, q) - f(p0, q0)),
        both_ways(nothing, lambda p, p0, q, q0: f(p, q)),
    ]
    sums = parts[0].union(parts[1]).union(parts[2]).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return sums.select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def audit(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): `pair` rows for sources, `term` rows for the first `top` terms."""
    counted = materialize(term_counts(docs), "term-counts")
    terms = counted.filter("term != ''").groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("places")
    )
    terms = materialize(terms.filter(F.col("docs") >= least_docs).drop("docs"), "terms")
    counts = terms.select("lang", "term", "total", F.explode("places").alias("place")).select("lang", "term", "total", "place.*")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_size"))
    groups = counted.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("size")), GROUP, "left").join(sizes, "lang", "left")
    groups = materialize(groups.fillna(0, ["size", "kept", "lang_size"]), "groups")
    return source_pairs(terms, counts, groups).union(telling_terms(counts, groups, top)).withColumn("rank", F.col("rank").cast("int"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ over all documents."""
    return audit(spark.read.parquet(f"{folder}/documents.parquet"))
