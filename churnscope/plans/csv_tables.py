"""Import of headed CSV files whose columns nobody declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.snapshots import CSV_LINES
from churnscope.sources import headed_csv
from churnscope.sources.csv_lines import number_lines, read_lines
from churnscope.sources.tables import publish, publish_all, publish_path, read_table


def read_any_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Import CSV files by their own headers and describe every column found.

    Reads the table of delivered lines or, if given, a folder of ``.csv`` files.
    Files with the same columns and types share one typed table,
    ``csv_tables/<layout>``; ``csv_table_files`` names the layout of each file.
    One Spark job writes each layout, however many files have it.  Refused lines
    go to a quarantine with the reason.
    """
    lines = (read_table(spark, data_dir, CSV_LINES) if folder is None
             else number_lines(publish(spark, read_lines(spark, folder), data_dir, "csv_file_lines")))
    names = publish(spark, headed_csv.headers(lines), data_dir, "csv_table_headers")
    split = publish(spark, headed_csv.split_lines(lines, names), data_dir, "csv_table_lines")
    publish(spark, split.where("reason IS NOT NULL").drop("fields"), data_dir, "csv_table_quarantine")
    rows = split.where("reason IS NULL").select(*headed_csv.ORIGIN, "fields")
    columns = publish(spark, headed_csv.describe_columns(names, rows), data_dir, "csv_table_columns")

    files = publish(spark, headed_csv.layouts(columns), data_dir, "csv_table_files")
    by_layout = publish_path(spark, data_dir, "csv_rows_by_layout")
    rows.join(files.select("file_name", "layout"), "file_name").write.partitionBy("layout").parquet(by_layout)
    dealt = spark.read.schema("file_name string, line_no long, fields array<string>, layout string").parquet(by_layout)
    found = files.select("layout", "columns").dropDuplicates(["layout"]).collect()
    publish_all(spark, data_dir, {f"csv_tables/{f['layout']}": headed_csv.typed_rows(dealt.where(dealt.layout == f["layout"]), f["columns"]) for f in found})
    return columns
