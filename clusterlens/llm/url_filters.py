"""URL filters: every capture is judged by the list entries that were active when it was fetched.

List entries are dated: an entry adds a domain to a list or removes it. Each change holds until the
next one for the same list and domain, which gives validity intervals; an as-of join then finds the
interval that a capture's time falls into. A domain covers its subdomains.

Intervals and captures meet by domain and month, so a long list history does not end up under a single
key. Busy hosts and the top-level domains above most hosts are dealt over several tasks. Only DataFrame
functions are used.

Defined cases: a capture without a readable host or time matches nothing and is kept; repeated
captures are repeated in the result; of changes at the same moment an addition wins; entries without
a list, domain or time are ignored; clashing columns are replaced; empty tables give no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.hot_keys import even_join, frequent_keys


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and a final dot; null if there is none."""
    name = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(name, r"\.$", ""), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all domains above it: a.b.c gives a.b.c, b.c and c."""
    parts = F.split(name, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_to) from (list, domain, change, changed_at), change being
    `add` or `remove`; an open end is null."""
    named = entries.select("list", F.lower(F.trim("domain")).alias("domain"), "changed_at", (F.col("change") == "add").alias("listed")).dropna()
    moments = named.groupBy("list", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (
        moments.withColumn("valid_to", F.lead("changed_at").over(later)).filter("listed")
        .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """(key, url, fetched_at, host, lists, blocked): the lists that held the host at fetch time."""
    rows = captures.select(key, "url", "fetched_at", host(F.col("url")).alias("host"))
    asked = (
        rows.filter("fetched_at is not null and host is not null")
        .select("host", "fetched_at").distinct()
        .select("host", "fetched_at", F.explode(domains(F.col("host"))).alias("domain"), F.trunc("fetched_at", "month").alias("month"))
    )
    # An open interval ends with the last capture.
    last = captures.agg(F.max("fetched_at").alias("last"))
    until = F.least("last", F.coalesce("valid_to", "last"))
    spread = (
        intervals(entries).crossJoin(F.broadcast(last)).filter(F.col("valid_from") <= until)
        .withColumn("month", F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))))
        .drop("last")
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    busy = frequent_keys(asked.groupBy("domain", "month").agg(F.count("*").alias("n")), ["domain", "month"])
    found = even_join(asked, spread, ["domain", "month"], busy).filter(active).groupBy("host", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    return rows.join(found, ["host", "fetched_at"], "left").select(
        key, "url", "fetched_at", "host", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("lists").isNotNull().alias("blocked")
    )
