"""Secret scanning with a ledger of content-addressed blobs.

Every text version is addressed by the SHA-256 of its content. The ledger, a growing Parquet table,
records which rules in which version have read which blob and what they found. A scan therefore
reads only blobs that some current rule has not seen, once each, however many paths or versions
carry them, and findings are joined back to all of those.

Defined cases: a null text counts as an empty one; a null key is a key like any other; copies are scanned once and reported for every
row; repeated rows are repeated in the result; extra columns are kept, clashing ones replaced; an
empty table gives an empty result and adds nothing to the ledger.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.session import materialize, new_output_dir

FINDINGS = "array<struct<rule:string,start:int,end:int>>"
#: The list of up to this many blobs to be scanned, about 200 bytes each, is sent to the texts instead of moving these.
SENT_BLOBS = 20_000


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` count if `group` has `least` characters or more.

    A text without any of the `hints` in lower case cannot match and is not searched. Raise
    `version` with every change, so that blobs already in the ledger are read again.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = field(default=())
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2, least=6, hints=("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]+", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", hints=("private key-----",)),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40, hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", hints=("eyj",)),
)


def find(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """All findings in a text: character positions, by start and then in the order of the rules."""
    lower, out = text.lower(), []
    for order, rule in enumerate(rules):
        if rule.hints and not any(hint in lower for hint in rule.hints):
            continue
        # A run of one character class can be searched at its least length: the match is the same run.
        pattern = f"{rule.pattern[:-1]}{{{rule.least},}}" if re.fullmatch(r"\[[^\]]+\]\+", rule.pattern) else rule.pattern
        for m in re.finditer(pattern, text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                out.append((m.start(), order, m.end(), rule.name))
    return [{"rule": name, "start": start, "end": end} for start, _, end, name in sorted(out)]


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows: blob, the rules that read it in one scan, and their findings."""
    schema = f"blob string, rules array<string>, findings {FINDINGS}"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bring the ledger up to date with `docs` and return (key, blob, findings) for every row.

    `key` identifies a version of a text. Where few blobs are new, as in a repeated scan, texts are
    scanned where they are; otherwise they are brought together with the list of new ones first.
    """
    spark = docs.sparkSession
    tags = F.array(*[F.lit(rule.tag) for rule in rules])
    body = F.coalesce(F.col(text), F.lit(""))
    paths = docs.select(F.col(key).alias("key"), F.sha2(body, 256).alias("blob"))
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).filter(F.array_contains(tags, F.col("rule")))
    known = seen.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    unseen = (
        paths.groupBy("blob").agg(F.min("key").alias("key")).join(known, "blob", "left")
        .select("key", "blob", F.array_except(tags, F.coalesce("known", F.array().cast("array<string>"))).alias("missing"))
        .filter(F.size("missing") > 0)
    )
    by_tag = {rule.tag: rule for rule in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        read: set[str] = set()
        for batch in batches:
            # Of copies under one key, as those without a key are, a task reads only the first.
            blobs = batch.column("blob").to_pylist()
            first = [i for i, blob in enumerate(blobs) if not (blob in read or read.add(blob))]
            batch = batch.take(pa.array(first, pa.int64()))
            missing = batch.column("missing").to_pylist()
            found = [find(t.as_py(), tuple(by_tag[tag] for tag in todo)) for t, todo in zip(batch.column("body"), missing)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("missing"), pa.array(found, pa.list_(schema))], names=["blob", "rules", "findings"]
            )

    texts = docs.select(F.col(key).alias("key"), F.sha2(body, 256).alias("blob"), body.alias("body"))
    # The blob is part of the join, so that a key on two different texts still scans the right one.
    unseen = materialize(unseen.select(F.col("key").alias("_key"), F.col("blob").alias("_blob"), "missing"), "unseen-blobs")
    n_unseen = unseen.count()
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("blob") == F.col("_blob"))
    todo = texts.join(unseen.hint("broadcast" if n_unseen <= SENT_BLOBS else "shuffle_hash"), same).select("blob", "body", "missing")
    if n_unseen:
        done = todo.mapInArrow(run, f"blob string, rules array<string>, findings {FINDINGS}")
        done.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)

    names = [rule.name for rule in rules]
    current = read_ledger(spark, ledger).filter(F.size("findings") > 0).select("blob", F.explode("rules").alias("tag"), "findings")
    # Findings of outdated rule versions stay in the ledger but not in the result.
    current = current.filter(F.array_contains(tags, F.col("tag"))).select(
        "blob", F.explode(F.filter("findings", lambda f: f["rule"] == F.substring_index(F.col("tag"), "@", 1))).alias("f")
    )
    rank = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("f.rule")).cast("int")
    found = current.distinct().groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("f.start", rank.alias("rank"), "f.end", "f.rule"))).alias("found")
    )
    empty = F.array().cast(FINDINGS)
    ordered = F.transform("found", lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["end"].alias("end")))
    return paths.join(found, "blob", "left").select(
        F.col("key").alias(key), "blob", F.coalesce(ordered, empty).alias("findings")
    )


def redact(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with every finding replaced by [SECRET]; overlapping findings become one mark.

    Rows without findings keep their text as it is.
    """
    found = scan(docs, ledger, rules, key, text).filter(F.size("findings") > 0)
    spans = found.select(F.col(key).alias("_key"), F.col("blob").alias("_blob"), F.col("findings").alias("_found")).distinct()
    same = docs[key].eqNullSafe(spans["_key"]) & (F.sha2(F.coalesce(docs[text], F.lit("")), 256) == spans["_blob"])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(state: Column, f: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, f["start"] - state["at"])
        return F.struct(
            F.when(f["start"] >= state["at"], F.concat(state["out"], before, F.lit("[SECRET]"))).otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], f["end"]).alias("at"),
        )

    rest = lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.length(text)))
    clean = F.when(F.col("_found").isNull(), F.col(text)).otherwise(F.aggregate("_found", start, cut, rest))
    return docs.join(spans, same, "left").withColumn(text, clean).select(*docs.columns)


def _digest(findings: Column) -> Column:
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found with a ledger of its own for this run."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"), new_output_dir(spark, "secret-ledger"))
    base = ("assign", "access", "hex")
    count = lambda rule: F.size(F.filter("findings", lambda f: f["rule"] == rule)).cast("long")
    return found.select(
        "doc_id",
        *[count(rule).alias(f"n_{rule}") for rule in base],
        F.sha2(_digest(F.filter("findings", lambda f: f["rule"].isin(*base))), 256).alias("base_sha256"),
        _digest(F.col("findings")).alias("spans"),
        "blob",
    )
