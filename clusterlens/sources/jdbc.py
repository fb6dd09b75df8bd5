"""Reading the inventory tables from the operational relational store, in parallel.

The keys are strings, so Spark's numeric column partitioning does not apply. Each table is instead
split by the last characters of one of its key columns: names are numbered or random, so their ends
spread evenly. Which column, and how many characters, follows from small aggregate queries: the first
ending whose largest group fits into one read, or else the one with the smallest largest group.
Endings are then packed into reads of similar size, so the number of reads follows the row count of
every table. Rows whose column is NULL or empty are one more read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.schema import TABLES


ROWS_PER_READ = 1_000_000
LONGEST_TAIL = 3


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _ident(column: str) -> str:
    """Quoted identifier: Spark creates JDBC columns under quoted, case-preserved names."""
    return '"' + column.replace('"', '""') + '"'


def _tail(column: str, length: int) -> str:
    """SQL for the last characters of a column, or all of a shorter value."""
    c = _ident(column)
    return f"CASE WHEN LENGTH({c}) > {length} THEN SUBSTR({c}, LENGTH({c}) - {length - 1}) ELSE {c} END"


def tail_histogram(
    spark: SparkSession, url: str, table: str, column: str, props: Mapping[str, str], length: int = 1
) -> list[tuple[str, int]]:
    """Rows per ending of `column`; for short endings there are few, however large the table."""
    query = (
        f"(SELECT tail, COUNT(*) AS n FROM (SELECT {_tail(column, length)} AS tail FROM {table} "
        f"WHERE LENGTH({_ident(column)}) > 0) t GROUP BY tail) h"
    )
    return sorted((r[0], int(r[1])) for r in spark.read.jdbc(url, query, properties=dict(props)).collect())


def balanced_predicates(column: str, histogram: list[tuple[str, int]], partitions: int, length: int = 1) -> list[str]:
    """Group the endings into about `partitions` buckets of similar row counts."""
    total = sum(n for _, n in histogram) or 1
    target = total / max(1, partitions)
    buckets: list[list[str]] = [[]]
    filled = 0
    for tail, n in histogram:
        if buckets[-1] and filled + n > target:
            buckets.append([])
            filled = 0
        buckets[-1].append(tail)
        filled += n
    preds = [f"{_tail(column, length)} IN ({', '.join(_quote(t) for t in b)})" for b in buckets if b]
    preds.append(f"{_ident(column)} IS NULL OR LENGTH({_ident(column)}) = 0")
    return preds


def split_predicates(
    spark: SparkSession, url: str, table: str, props: Mapping[str, str], partitions: int | None, rows_per_read: int
) -> list[str]:
    """Predicates that cut a table into reads of at most about `rows_per_read` rows, or into `partitions` reads."""
    best = None
    for length in range(1, LONGEST_TAIL + 1):
        for column in TABLES[table].key:
            histogram = tail_histogram(spark, url, table, column, props, length)
            total, largest = sum(n for _, n in histogram), max((n for _, n in histogram), default=0)
            reads = partitions or -(-total // rows_per_read) or 1
            if best is None or largest < best[0]:
                best = largest, column, histogram, reads, length
            if largest * reads <= 1.5 * total:
                return balanced_predicates(column, histogram, reads, length)
    _, column, histogram, reads, length = best
    return balanced_predicates(column, histogram, reads, length)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    rows_per_read: int = ROWS_PER_READ,
) -> DataFrame:
    """One table, read in parallel and cast to its declared schema."""
    props = dict(properties or {})
    spec = TABLES[table]
    preds = split_predicates(spark, url, table, props, partitions, rows_per_read)
    raw = spark.read.jdbc(url, table, predicates=preds, properties=props)
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(by_lower[c.name]).cast(c.dtype).alias(c.name) for c in spec.columns])


def load_jdbc(
    spark: SparkSession,
    url: str,
    tables: Iterable[str],
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    rows_per_read: int = ROWS_PER_READ,
) -> Catalog:
    return Catalog(spark, {t: read_jdbc_table(spark, url, t, partitions, properties, rows_per_read) for t in tables})


def derby_column_types(table: str, width: int = 1024) -> str:
    """Column types for creating a table in Derby: the key columns as VARCHAR, so the split predicates
    can compare them. Derby stores other strings as CLOB, which also accepts NULLs."""
    return ", ".join(f"{c} VARCHAR({width})" for c in TABLES[table].key)
