"""Publishing a clean snapshot of a raw inventory export.

Rows breaking the store's rules are quarantined with a reason instead of being loaded:
'null' (a required column is NULL), 'check' (a counter below one or a size not above zero),
'too_long' (a string over its declared limit), 'repeat' (an exact copy of a row already kept)
and 'key_conflict' (distinct rows left sharing a primary key; all of them go). Kept rows pass the
key, NULL, check and length audits by construction.

`publish_inventory_snapshot` stops there. `publish_consistent_inventory` also resolves references: a
row whose parent is missing, or was itself quarantined, is an 'orphan', and links to previous versions
that are not there are cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.functions.columns import any_null, union_all
from clusterlens.operators.audits import CHECK_RULES, declared_length, perhaps_repeated, repeated_keys
from clusterlens.operators.mounts import volumes_by_kind
from clusterlens.schema import DEPLOYMENT_KEY, INVENTORY, PREVIOUS_VERSION, REFERENCES, TABLES
from clusterlens.session import materialize
from clusterlens.sources.snapshot import (
    REPORT_LAYOUT,
    mark_published,
    new_snapshot,
    read_snapshot,
    read_snapshot_table,
    write_table,
)


def _violation(table: str) -> Column:
    spec = TABLES[table]
    check = F.lit(False)
    for t, column, fails in CHECK_RULES:
        if t == table:
            check = check | F.coalesce(fails(F.col(column)), F.lit(False))
    too_long = F.lit(False)
    for c in spec.columns:
        if c.limit is not None:
            too_long = too_long | F.coalesce(declared_length(c) > c.limit, F.lit(False))
    return F.when(any_null(spec.required), "null").when(check, "check").when(too_long, "too_long")


def decide_rows(df: DataFrame, table: str) -> DataFrame:
    """Every row of one table with `reason`: NULL for a kept row, else why it is quarantined.

    Rows whose key has a hash of its own are kept without further comparison, where they are. All others are
    set aside in a table of their own, so that quarantined rows are found without reading the whole table again.
    """
    spec = TABLES[table]
    cols = spec.column_names
    rows = df.select(*cols).withColumn("_why", _violation(table))
    valid = rows.where(F.col("_why").isNull()).withColumn("_hash", F.xxhash64(*spec.key))
    repeated = perhaps_repeated(valid, spec.key)
    single = valid.join(repeated, "_hash", "left_anti")
    several = materialize(valid.join(repeated, "_hash", "left_semi").select(*cols, F.monotonically_increasing_id().alias("_rid")), "several")
    broken = rows.where(F.col("_why").isNotNull()).select(*cols, F.col("_why").alias("reason"))
    aside = materialize(broken.unionByName(_decide_repeated(several, table)), "aside")
    return single.select(*cols, F.lit(None).cast("string").alias("reason")).unionByName(aside)


def _decide_repeated(several: DataFrame, table: str) -> DataFrame:
    """Valid rows that may share their key, with `reason`.

    Each row has an id. Exact repeats keep the row with the smallest id, found by a min per distinct row and
    matched back on the unique id, so a row repeated millions of times never lands in one task.
    Key conflicts are then found on the remaining distinct rows.
    """
    spec = TABLES[table]
    cols = spec.column_names
    keepers = several.groupBy(*cols).agg(F.min("_rid").alias("_rid")).select("_rid", F.lit(True).alias("_first"))
    marked = several.join(keepers, "_rid", "left")
    unique = marked.where(F.col("_first").isNotNull())
    clashing = repeated_keys(unique, spec.key).withColumn("_clash", F.lit(True))
    decided = unique.join(clashing, list(spec.key), "left").select(
        *cols, F.when(F.col("_clash").isNotNull(), "key_conflict").alias("reason")
    )
    return marked.where(F.col("_first").isNull()).select(*cols, F.lit("repeat").alias("reason")).unionByName(decided)


def publish_inventory_snapshot(spark: SparkSession, cat: Catalog, root: str) -> DataFrame:
    """Quarantine, write kept and quarantined rows as one new snapshot, publish it, and report
    (table_name, rows_read, rows_kept, rows_quarantined) from what was written."""
    sid, folder = new_snapshot(root)
    names = []
    for t in INVENTORY:
        decided = decide_rows(cat[t], t)
        write_table(decided.where(F.col("reason").isNull()).drop("reason"), f"{folder}/{t}", REPORT_LAYOUT.get(t))
        quarantined = decided.where(F.col("reason").isNotNull()).select(F.lit(t).alias("table_name"), "*")
        write_table(quarantined, f"{folder}/quarantine_{t}")
        names += [t, f"quarantine_{t}"]
    mark_published(spark, root, sid, folder, names)
    written = read_snapshot(spark, folder, names, REPORT_LAYOUT)
    count = _row_count
    read = union_all([count(cat[t], t, "rows_read") for t in INVENTORY])
    kept = union_all([count(written[t], t, "rows_kept") for t in INVENTORY])
    quarantined = union_all([count(written[f"quarantine_{t}"], t, "rows_quarantined") for t in INVENTORY])
    return read.join(kept, "table_name").join(quarantined, "table_name")


def _row_count(df: DataFrame, table: str, alias: str) -> DataFrame:
    return df.groupBy().count().select(F.lit(table).alias("table_name"), F.col("count").alias(alias))


def _without_parent(rows: DataFrame, columns: tuple[str, ...], parents: DataFrame) -> DataFrame:
    """The distinct values of `columns` in `rows` that `parents`, its columns in the same order, lacks.

    Values are reduced before the join, so a parent with a large share of all children costs one row. The
    result is written: where little is missing, Spark then marks orphans without shuffling whole tables.
    """
    missing = rows.select(*columns).distinct().join(parents.toDF(*columns).distinct(), list(columns), "left_anti")
    return materialize(missing, "missing")


def _resolved(rows: DataFrame, table: str, published: Catalog) -> tuple[DataFrame, DataFrame]:
    """The decided rows of one table to publish, and those to quarantine with their reason: rows
    without a parent among the published rows are orphans."""
    cols = TABLES[table].column_names
    kept, quarantined = rows.where(F.col("reason").isNull()).select(*cols), [rows.where(F.col("reason").isNotNull())]
    missing = [
        (ref.child_cols, _without_parent(kept, ref.child_cols, published[ref.parent].select(*ref.parent_cols)))
        for ref in REFERENCES
        if ref.child == table and ref.on_delete != "SET NULL"
    ]
    if table == "montaggi":
        volumes = volumes_by_kind(published, ()).select("tipo_volume", "nome")
        missing.append((("tipo_volume", "nome_volume"), _without_parent(kept, ("tipo_volume", "nome_volume"), volumes)))
    for columns, values in missing:
        # Where nothing is missing, Spark skips the first join with all that it would read.
        quarantined.append(kept.join(values, list(columns), "left_semi").select(*cols, F.lit("orphan").alias("reason")))
        kept = kept.join(values, list(columns), "left_anti").select(*cols)
    return kept, union_all(quarantined)


def publish_consistent_inventory(spark: SparkSession, cat: Catalog, root: str) -> DataFrame:
    """Publish only clean rows whose references all resolve; returns (table_name, rows_read, rows_kept,
    orphans, links_cleared), counted from what was written.

    Tables are written parents first, each against the parents already written. Links between
    deployments are the only references that could form a loop, and they never remove a row, so one pass
    leaves no orphan. Deployments whose link was cleared are kept with it in `cleared_links`.
    """
    sid, folder = new_snapshot(root)
    published, names = Catalog(spark, {}), []
    for t in INVENTORY:
        kept, quarantined = _resolved(decide_rows(cat[t], t), t, published)
        if t == "deployments":
            dangling = _without_parent(kept.dropna(subset=list(PREVIOUS_VERSION)), PREVIOUS_VERSION, kept.select(*DEPLOYMENT_KEY))
            linked = kept.join(dangling.withColumn("_dangling", F.lit(True)), list(PREVIOUS_VERSION), "left")
            write_table(linked.where("_dangling").select(*DEPLOYMENT_KEY, *PREVIOUS_VERSION), f"{folder}/cleared_links")
            link = lambda c: F.when(F.col("_dangling").isNull(), F.col(c)).alias(c) if c in PREVIOUS_VERSION else F.col(c)
            kept = linked.select(*map(link, kept.columns))
        write_table(kept, f"{folder}/{t}", REPORT_LAYOUT.get(t))
        write_table(quarantined.select(F.lit(t).alias("table_name"), "*"), f"{folder}/quarantine_{t}")
        published = published.replace(**{t: read_snapshot_table(spark, folder, t, REPORT_LAYOUT.get(t))})
        names += [t, f"quarantine_{t}"]
    mark_published(spark, root, sid, folder, [*names, "cleared_links"])
    written = read_snapshot(spark, folder, [*names, "cleared_links"], REPORT_LAYOUT)
    orphans = [written[f"quarantine_{t}"].where("reason = 'orphan'") for t in INVENTORY]
    read = union_all([_row_count(cat[t], t, "rows_read") for t in INVENTORY])
    kept = union_all([_row_count(written[t], t, "rows_kept") for t in INVENTORY])
    lost = union_all([_row_count(o, t, "orphans") for o, t in zip(orphans, INVENTORY, strict=True)])
    cleared = _row_count(written["cleared_links"], "deployments", "links_cleared")
    return read.join(kept, "table_name").join(lost, "table_name").join(cleared, "table_name", "left").fillna(0, ["links_cleared"])


def _publish_sql() -> str:
    ops = {"num_repliche": "< 1", "num_servizi": "< 1", "dimensione": "<= 0"}
    parts = []
    for t in INVENTORY:
        spec = TABLES[t]
        cols = ", ".join(spec.column_names)
        bad = [f"{c} IS NULL" for c in spec.required]
        bad += [f"COALESCE({c} {ops[c]}, false)" for tt, c, _ in CHECK_RULES if tt == t]
        for c in spec.columns:
            if c.limit is not None:
                n = f"length(rtrim({c.name}))" if c.fixed_width else f"length({c.name})"
                bad.append(f"COALESCE({n} > {c.limit}, false)")
        key = ", ".join(spec.key)
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT {cols} FROM {t} WHERE NOT ({' OR '.join(bad)})) "
            f"GROUP BY {key} HAVING COUNT(*) = 1)) AS rows_kept"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_quarantined FROM ({body}) q"


PUBLISH_INVENTORY_SNAPSHOT_SQL = _publish_sql()
