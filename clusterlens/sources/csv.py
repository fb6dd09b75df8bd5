"""CSV export of reports: a header, one line per row in the report's order, RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Quoted empty text is read as this character first, since Spark would take it for NULL.
EMPTY = "\0"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY, "multiLine": "true"}


def _field(value: Column) -> Column:
    """A value as it stands in a line: quoted where it has a comma, quote, line break or outer blank.

    NULL is an empty field and empty text a pair of quotes. Spark's own writer can only quote outer
    blanks by quoting everything, which would make these two alike.
    """
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(r'[",\r\n]|^\s|\s\z'), quoted).otherwise(text)


def export_csv(df: DataFrame, folder: str, name: str, single_file: bool = False) -> str:
    """Write `df` as CSV under `folder/name`, replacing an earlier output of that name.

    The report's order is kept: a sorted report is range-partitioned, and its part files are
    numbered in that order, each with its own header. `single_file` funnels the rows through one task
    and is meant for small reports only.
    """
    path = f"{folder.rstrip('/')}/{name}"
    header = ",".join(f'"{c}"' if "," in c else c for c in df.columns)
    line = F.concat_ws(",", *[_field(F.col(c)) for c in df.columns])
    first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = (df.coalesce(1) if single_file else df).select(
        F.when(first_of_file, F.concat(F.lit(f"{header}\n"), line)).otherwise(line).alias("value")
    )
    lines.write.mode("overwrite").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    _name_as_csv(df.sparkSession, path)
    return path


def _name_as_csv(spark: SparkSession, path: str) -> None:
    """Give the text files just written under `path` the name that readers of CSV look for."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(conf)
    for status in files.listStatus(folder):
        if (name := status.getPath().getName()).endswith(".txt"):
            files.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(folder, f"{name[:-4]}.csv"))


def read_csv(spark, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    text = {c for c, kind in df.dtypes if kind == "string"}
    return df.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])
