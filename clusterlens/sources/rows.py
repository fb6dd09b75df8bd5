"""Building a Catalog from literal rows, matched to the declared columns by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from clusterlens.catalog import Catalog
from clusterlens.schema import TABLES


def load_rows(
    spark: SparkSession, rows: Mapping[str, Iterable[Mapping[str, object]]], tables: Iterable[str] | None = None
) -> Catalog:
    """A Catalog of the given tables; each row is a mapping of column name to value.

    Columns a row leaves out are NULL; names a table does not declare are an error. Tables not
    given are empty, so a small example only spells out what it is about.
    """
    names = list(tables) if tables is not None else list(TABLES)
    out = {}
    for t in names:
        spec = TABLES[t]
        given = list(rows.get(t, []))
        for r in given:
            unknown = set(r) - set(spec.column_names)
            if unknown:
                raise KeyError(f"{t} has no column(s) {sorted(unknown)}")
        data = [tuple(r.get(c) for c in spec.column_names) for r in given]
        out[t] = spark.createDataFrame(data, spec.struct)
    return Catalog(spark, out)
