"""Headed CSV and JSON-lines output, with exact read-back.

The CSV writer keeps strings untrimmed, quotes fields holding a comma, quote
or line break, doubles inner quotes, writes nulls as empty fields and empty
strings as ``""``, and puts U+FEFF before the first header cell of every part
file, so each part is a BOM-headed UTF-8 CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

# On read, unquoted empty fields become this marker and then null, while a
# quoted empty field stays an empty string; the marker never occurs in text.
NULL_SENTINEL = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, bom: bool = True) -> str:
    """Write ``df`` as headed CSV part files under ``path``."""
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV part files written by ``write_csv`` with the given column types."""
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", NULL_SENTINEL).option("emptyValue", "")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def write_csv_partitioned(df: DataFrame, path: str, column: str, bom: bool = True) -> str:
    """One CSV slice folder per value of ``column``, each file keeping every column.

    The slice key is the value in brackets, so the files still hold all columns,
    and a null and an empty value get slice folders of their own.
    """
    out = df.withColumn("slice", F.coalesce(F.concat(F.lit("["), F.col(column), F.lit("]")), F.lit("null")))
    if bom and df.columns:
        first = df.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    (out.write.options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""')
     .partitionBy("slice").csv(path))
    return path


def write_json_lines(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write rows as JSON lines, null fields kept as JSON null.

    With ``partition_by``, each value of that column gets its own folder.
    """
    writer = df.write.option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
    return path
