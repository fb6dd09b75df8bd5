"""Column expressions shared by the jobs. All are JVM built-ins, so they stay inside codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_array(*cols: str | Column) -> Column:
    """A key as array<string>, the form audits use to report keys of any width."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def normalized_op(col: str = "op") -> Column:
    """Change-feed operation with surrounding blanks removed and case folded."""
    return F.lower(F.trim(F.col(col)))


def is_ipv4(col: str | Column) -> Column:
    """Four dot-separated decimal numbers of one to three digits, each at most 255."""
    c = F.col(col) if isinstance(col, str) else col
    shape = c.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z")
    parts = F.split(c, r"\.")
    in_range = F.forall(parts, lambda p: p.cast("int") <= 255)
    return shape & F.coalesce(in_range, F.lit(False))


def all_not_null(cols: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def any_null(cols: Sequence[str]) -> Column:
    return ~all_not_null(cols)


def exact_round_mean(total: str, count: str, digits: int = 2) -> Column:
    """round(total / count, digits), half away from zero, with exact integer arithmetic.

    Dividing decimals first and rounding afterwards rounds twice; this computes the scaled
    numerator once and rounds it by integer division, so 201/200 gives 1.01 exactly.
    """
    scale = 10**digits
    units = f"((abs(CAST({total} AS BIGINT)) * {2 * scale} + {count}) div (2 * {count}))"
    signed = f"CASE WHEN {total} < 0 THEN -{units} ELSE {units} END"
    return F.expr(f"CAST(CAST({signed} AS DECIMAL(20,0)) / {scale} AS DECIMAL(12,{digits}))")


def first_by_order(
    df: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str], earliest: bool = False
) -> DataFrame:
    """For each key, the payload of the row that is greatest (or, with `earliest`, smallest) by
    `order`, compared left to right.

    Implemented as a max or min over a struct, which aggregates partially on the map side, so a
    key that holds a large share of the rows never has to be sorted inside one task as a window
    would.
    """
    pick = F.min if earliest else F.max
    best = pick(F.struct(*[F.col(c) for c in [*order, *payload]])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *payload]])


def left_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left equi-join that keeps rows with a NULL in `on` out of the shuffle.

    They match nothing, but would all land in one partition.
    """
    matched = df.where(all_not_null(on)).join(other, list(on), "left")
    return matched.unionByName(df.where(any_null(on)), allowMissingColumns=True)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
