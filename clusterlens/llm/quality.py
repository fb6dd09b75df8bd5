"""Quality rules: a threshold table compiled into one projection of built-in functions.

Each rule bounds one measure of a text. `judge` adds the measures and the verdict to every row
without a shuffle and without user functions, so the cost is one pass over the text.

Defined cases: a null text counts as an empty one, which has no words and is rejected; any extra
columns are kept, and a clashing measure column is replaced; an empty table gives an empty result.

Stop words are known for LANGUAGES only. A text labelled with another language has no stop word ratio
and breaks no rule about it; one without a label is judged as if it were in one of these languages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"

# The most frequent function words of English, German, French and Spanish.
LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to a in is that for it as was with be by on not he his but at are this have from or "
    "der die das und in zu den von ist mit nicht ein eine auf für im dem des sich als auch es an "
    "de la le et les des en un une du que est pour dans qui sur au par ne pas ce il "
    "el los las y del se por con no su para lo como al más o"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when `low <= measure <= high`; a bound of None is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Texts under 50 words are rejected, as are those of which over half the words stand in repeated
# three-word windows. The ratios behind them reject symbol noise, menus and word lists.
BASE_RULES = (
    Rule("few_words", "n_words", low=50),
    Rule("repeated_words", "repeat_word_ratio", high=0.5),
)
RATIO_RULES = (
    Rule("word_length", "mean_word_chars", low=1.5, high=20),
    Rule("symbols", "symbol_word_ratio", high=0.2),
    Rule("stop_words", "stop_word_ratio", low=0.01),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


RATIOS = {
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_word_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
}


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def measures(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts and ratios that rules refer to; `lang` holds language codes, where there is such a column.

    Repeated words are those inside a three-word window that the text holds twice or more: hashes
    of the windows are sorted with their positions, those whose words equal a neighbour's are kept,
    and each kept window adds the words that the one before it has not covered.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    step = docs.withColumn("_words", F.array_remove(F.split(body, f"{SPACE}+"), ""))
    step = step.withColumn(
        "_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ).withColumn("n_words", F.size("_words").cast("long"))
    word = lambda at: F.get("_words", at)
    step = step.withColumn(
        "_windows",
        F.when(
            F.col("n_words") > 3,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda at: F.struct(
                        F.xxhash64(word(at), word(at + 1), word(at + 2)).alias("hash"), at.alias("at")
                    ),
                )
            ),
        ),
    )

    def same(x: Column, y: Column) -> Column:
        equal = x["hash"] == y["hash"]
        for k in range(3):
            equal = equal & (word(x["at"] + k) == word(y["at"] + k))
        return equal

    last = F.size("_windows") - 1
    step = step.withColumn(
        "_repeats",
        F.sort_array(
            F.transform(
                F.filter(
                    "_windows",
                    lambda x, i: ((i > 0) & same(x, F.get("_windows", i - 1)))
                    | ((i < last) & same(x, F.get("_windows", i + 1))),
                ),
                lambda x: x["at"],
            )
        ),
    )
    step = step.withColumn(
        "n_repeat_words",
        F.coalesce(
            F.aggregate(
                F.transform(
                    "_repeats",
                    lambda at, i: F.when(i == 0, F.lit(3)).otherwise(
                        F.least(F.lit(3), at - F.get("_repeats", i - 1))
                    ),
                ),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
            F.lit(0).cast("long"),
        ),
    )
    stop = sorted(set(STOP_WORDS))
    counts = {
        "n_words": F.col("n_words"),
        "n_repeat_words": F.col("n_repeat_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(stop))),
    }
    # The counts leave through a generator: filters on them then stay above it, where the optimiser
    # would otherwise copy the whole computation into each filter.
    row = F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])
    kept = [c for c in docs.columns if c not in {*counts, *RATIOS}]
    ratios = {name: _ratio(part, whole) for name, (part, whole) in RATIOS.items()}
    if lang in kept:
        code = F.lower(F.substring_index(F.translate(F.col(lang), "_", "-"), "-", 1))
        ratios["stop_word_ratio"] = F.when(code.isNull() | code.isin(*LANGUAGES), ratios["stop_word_ratio"])
    return step.select(*kept, F.inline_outer(F.array(row))).withColumns(ratios)


def broken(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules a row breaks, as one array expression over its measures."""

    def fails(rule: Rule) -> Column:
        out = F.lit(False)
        if rule.low is not None:
            out = out | (F.col(rule.measure) < rule.low)
        if rule.high is not None:
            out = out | (F.col(rule.measure) > rule.high)
        return out

    return F.array_compact(F.array(*[F.when(fails(r), F.lit(r.name)) for r in rules]))


def judge(
    docs: DataFrame,
    base: tuple[Rule, ...] = BASE_RULES,
    ratios: tuple[Rule, ...] = RATIO_RULES,
    text: str = "text",
) -> DataFrame:
    """Every row with its measures, `broken_rules`, `base_failed` and `kept`."""
    out = measures(docs, text).withColumn("broken_rules", broken(base + ratios))
    names = F.array(*[F.lit(r.name) for r in base]) if base else F.array().cast("array<string>")
    return out.withColumn("base_failed", F.arrays_overlap("broken_rules", names)).withColumn(
        "kept", F.size("broken_rules") == 0
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "broken_rules",
    )
