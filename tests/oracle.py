"""Comparing a Spark result with the same question asked of DuckDB over the raw Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INVENTORY_FILES = [
    "developers",
    "servizi",
    "deployments",
    "servizi_deployed",
    "nodi",
    "containers",
    "volumi_locali",
    "volumi_globali",
    "volumi_distribuiti",
    "allocazioni_distribuite",
    "montaggi",
    "container_changes",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INVENTORY_FILES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_sort_key), sorted(d, key=_sort_key)
    if s != d:
        missing = [r for r in d if r not in s][:5]
        extra = [r for r in s if r not in d][:5]
        raise AssertionError(f"{len(s)} spark rows vs {len(d)} duckdb rows; missing {missing}; extra {extra}")
    return len(s)
