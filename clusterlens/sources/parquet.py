"""Reading the inventory tables from Parquet under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.catalog import Catalog
from clusterlens.schema import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it under another type."""


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _check_schema(table: str, found: T.StructType) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    for col in TABLES[table].columns:
        if col.name not in stored:
            raise SchemaMismatch(f"table {table}: declared column {col.name} is missing")
        if stored[col.name] != col.dtype:
            raise SchemaMismatch(
                f"table {table}: column {col.name} is {stored[col.name].simpleString()}, "
                f"declared {col.dtype.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, table: str, trim_fixed_width: bool = False) -> DataFrame:
    """One table under its declared schema, columns in declared order, extra columns dropped.

    The stored footer schema is compared with the declaration first, so a missing or retyped
    column fails loudly instead of reading back as NULLs. Values are read as stored; with
    `trim_fixed_width`, CHAR(n) columns lose their trailing blanks, as the store compares them.
    """
    spec = TABLES[table]
    path = table_path(root, table)
    _check_schema(table, spark.read.parquet(path).schema)
    df = spark.read.schema(spec.struct).parquet(path)
    if trim_fixed_width:
        df = df.select(
            *[F.rtrim(F.col(c.name)).alias(c.name) if c.fixed_width else F.col(c.name) for c in spec.columns]
        )
    return df


def load_catalog(
    spark: SparkSession, root: str, tables: Iterable[str] | None = None, trim_fixed_width: bool = False
) -> Catalog:
    """Lazy Catalog over the inventory folder; nothing is scanned until a job runs."""
    names = list(tables) if tables is not None else list(TABLES)
    return Catalog(spark, {t: read_table(spark, root, t, trim_fixed_width) for t in names})


def table_row_counts(cat: Catalog, tables: Iterable[str] | None = None) -> DataFrame:
    """(table_name, row_count) for the named tables, one distributed count each."""
    names = list(tables) if tables is not None else list(cat)
    parts = [cat[t].groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("row_count")) for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Read all twelve tables under their declared schemas and report how many rows each holds."""
    return table_row_counts(load_catalog(spark, root, trim_fixed_width=True))


LOAD_INVENTORY_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in TABLES)
