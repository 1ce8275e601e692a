"""Headed CSV files of any layout: names come from the header, types from the values.

Lines arrive as (file_name, line_no, line).  Every field gets a small code for
what it could be read as, so finding the types of all columns is one grouped
maximum with partial sums and no field text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.csv_lines import split_fields

# Field texts that mean "missing" in files of unknown origin.
MISSING_TEXTS = ["", "#N/A", "#NA", "N/A", "NA", "n/a", "<NA>", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None"]

NO_HEADER = "the file has no header"
NO_LINE_NUMBER = "no line number"
TOO_MANY_FIELDS = "more fields than the header"

_WHOLE_RE = r"^[+-]?[0-9]+\z"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Columns of every typed table that tell where a row came from.
ORIGIN = ["file_name", "line_no"]


def _text() -> Column:
    return F.regexp_replace("line", "\r$", "")


def headers(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``header``, the column names in line 1; a file with a blank first line has none."""
    text = F.regexp_replace(_text(), "^\ufeff", "")
    first = lines.where("line_no = 1 AND file_name IS NOT NULL").select("file_name", text.alias("text")).where(F.trim("text") != "")
    return first.groupBy("file_name").agg(F.min("text").alias("text")).select("file_name", split_fields(F.col("text")).alias("header"))


def split_lines(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Data lines as ``fields``, one for each name of their file's header, or with the ``reason`` for refusing them.

    Blank and null lines are skipped, fields missing at the end of a line are
    null, and refused lines keep their text in ``line``.
    """
    data = lines.where("line_no IS NULL OR line_no > 1").withColumn("text", _text()).where(F.trim("text") != "")
    # The one-row generator keeps Spark from splitting a line again for each use of its fields.
    split = data.join(names, "file_name", "left").select(*ORIGIN, "line", "header", F.explode(F.array(split_fields(F.col("text")))).alias("found"))
    reason = (F.when(F.col("header").isNull(), NO_HEADER).when(F.col("line_no").isNull(), NO_LINE_NUMBER)
              .when(F.size("found") > F.size("header"), TOO_MANY_FIELDS))

    def value(_: Column, place: Column) -> Column:
        field = F.get("found", place)
        return F.when(~field.isin(MISSING_TEXTS), field)

    return split.withColumn("reason", reason).select(
        *ORIGIN, F.when(F.col("reason").isNull(), F.transform("header", value)).alias("fields"), "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def describe_columns(names: DataFrame, rows: DataFrame) -> DataFrame:
    """Each file's columns with their type and how many accepted lines have a value there."""
    def kind(field: Column) -> Column:
        whole = field.rlike(_WHOLE_RE) & field.try_cast("bigint").isNotNull()
        return F.when(field.isNull(), 0).when(whole, 1).when(field.rlike(_DECIMAL_RE), 2).otherwise(3)

    titles = names.select("file_name", F.posexplode("header").alias("place", "column_name")).withColumn("kind", F.lit(None).cast("int"))
    kinds = rows.select("file_name", F.posexplode(F.transform("fields", kind)).alias("place", "kind"))
    grouped = titles.unionByName(kinds, allowMissingColumns=True).groupBy("file_name", "place").agg(
        F.max("column_name").alias("column_name"), F.max("kind").alias("kind"),
        F.count_if(F.col("kind") > 0).alias("filled"), F.count_if(F.col("kind") == 0).alias("missing"))
    data_type = F.when(F.col("kind") == 1, "bigint").when(F.col("kind") == 3, "string").otherwise("double")
    return grouped.select("file_name", (F.col("place") + 1).cast("bigint").alias("position"), "column_name", data_type.alias("data_type"), "filled", "missing")


def layouts(columns: DataFrame) -> DataFrame:
    """``file_name``, its ``columns`` in order and ``layout``, a name shared by files with equal columns and types."""
    listed = columns.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("columns"))
    return listed.withColumn("layout", F.concat(F.lit("layout_"), F.substring(F.sha2(F.to_json("columns"), 256), 1, 16)))


def typed_rows(rows: DataFrame, columns: list) -> DataFrame:
    """Rows of files with one layout as a table with real columns.

    A name that is blank or taken already, whatever its case, gets its position added.
    """
    taken, out = set(ORIGIN), []
    for column in columns:
        name = column["column_name"].strip()
        while not name or name.lower() in taken:
            name = f"{name or 'column'}_{column['position']}"
        taken.add(name.lower())
        out.append(F.get("fields", F.lit(column["position"] - 1)).cast(column["data_type"]).alias(name))
    return rows.select(*ORIGIN, *out)
