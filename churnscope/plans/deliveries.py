"""Loading of delivered profile files into the current customer table.

A ledger remembers each file by name and content.  Files it knows are not read
again, so loading the same delivery twice changes nothing; a corrected file of
the same name is loaded anew.  New files are decoded, their bad rows and refused
files go to a quarantine, and the customers they bring are updated by CustomerID
in the stored table.  The ledger is written last: a run that broke off is simply
repeated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import snapshots
from churnscope.plans.customers import PROFILES, raw_profiles
from churnscope.plans.snapshots import CSV_LINES, PROFILE_LAYOUT, WORKBOOKS, customer_table
from churnscope.sources.csv_lines import WRONG_HEADER, number_lines, parse_profile_lines, read_lines, snapshot_time_of_file
from churnscope.sources.tables import current_version, publish, read_current, read_table, table_version
from churnscope.sources.workbooks import decode_workbooks, workbook_files

CUSTOMERS, LEDGER, QUARANTINE = "customers", "load_ledger", "delivery_quarantine"
NO_DATE = "no export date in the file name"
_LEDGER_SCHEMA = "file_name string, format string, digest string, status string, loaded_rows long, refused_rows long"


def _delivered(spark: SparkSession, data_dir: str, folder: str | None) -> tuple[DataFrame, DataFrame]:
    """Workbooks (file_name, extracted_at, content) and CSV lines (file_name, line_no, line), from tables or a folder.

    A workbook in a folder counts as extracted when the file was last changed.
    """
    if folder is None:
        return read_table(spark, data_dir, WORKBOOKS), read_table(spark, data_dir, CSV_LINES)
    books = workbook_files(spark, folder).select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                                                 F.col("modificationTime").alias("extracted_at"), "content")
    return books, number_lines(publish(spark, read_lines(spark, folder), data_dir, "csv_export_lines"))


def _digests(books: DataFrame, lines: DataFrame) -> DataFrame:
    """Name, format and content digest of every delivered file; that of a CSV file adds up its numbered lines."""
    line_hash = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    return (books.select("file_name", F.lit("xlsx").alias("format"), F.sha2("content", 256).alias("digest"))
            .unionByName(lines.groupBy("file_name").agg(F.concat_ws(":", F.count("*"), F.sum(line_hash)).alias("digest"))
                         .select("file_name", F.lit("csv").alias("format"), "digest")))


def _load_new(spark: SparkSession, data_dir: str, books: DataFrame, lines: DataFrame, new: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Customer rows of the new files, and their ledger rows; refused rows and files are quarantined."""
    books = books.join(new.where("format = 'xlsx'").select("file_name"), "file_name", "left_semi")
    decoded = publish(spark, decode_workbooks(books.withColumnRenamed("file_name", "path"), **PROFILE_LAYOUT), data_dir, "decoded_workbooks")
    sheets = decoded.select(F.col("source_file").alias("file_name"), F.lit("xlsx").alias("format"), F.col("source_row").alias("line_no"), "reason",
                            (F.col("source_row") == 0).alias("whole_file"))
    good_sheets = (decoded.where("reason IS NULL").withColumnsRenamed({"source_file": "file_name", "source_row": "line_no"})
                   .join(books.select("file_name", "extracted_at"), "file_name"))

    lines = lines.join(new.where("format = 'csv'").select("file_name"), "file_name", "left_semi")
    dated = snapshot_time_of_file(F.col("file_name")).isNotNull()
    parsed = parse_profile_lines(lines.where(dated))
    good_lines = publish(spark, parsed.good, data_dir, "csv_profiles")
    bad_lines = parsed.quarantine.select("file_name", "line_no", "reason", (F.col("reason") == WRONG_HEADER).alias("whole_file"))
    undated = lines.where(~dated).groupBy("file_name").agg(F.lit(0).cast("long").alias("line_no"), F.lit(NO_DATE).alias("reason"), F.lit(True).alias("whole_file"))
    exports = (good_lines.select("file_name", "line_no", F.lit(None).cast("string").alias("reason"), F.lit(False).alias("whole_file"))
               .unionByName(bad_lines).unionByName(undated).withColumn("format", F.lit("csv")))

    rows = sheets.unionByName(exports)
    publish(spark, rows.where("reason IS NOT NULL").drop("whole_file"), data_dir, QUARANTINE)
    counted = rows.groupBy("file_name", "format").agg(F.max("whole_file").alias("refused"), F.count_if(F.col("reason").isNull()).alias("good"), F.count("reason").alias("bad"))
    refused = F.coalesce("refused", F.lit(False))
    ledger = new.join(counted, ["file_name", "format"], "left").select(
        "file_name", "format", "digest", F.when(refused, "refused").otherwise("loaded").alias("status"),
        *[F.when(refused, 0).otherwise(F.coalesce(c, F.lit(0))).cast("long").alias(name) for c, name in (("good", "loaded_rows"), ("bad", "refused_rows"))])
    return [snapshots.customer_rows(good_sheets, snapshots.WORKBOOK, "extracted_at"), snapshots.csv_rows(good_lines)], ledger


def load_deliveries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load all delivered workbooks and CSV exports; one row per file with what it brought.

    Reads the tables of delivered files or, if given, a folder of ``.xlsx`` and
    ``.csv`` files.  ``current_customers`` counts the customers whose newest
    profile is in the file.
    """
    books, lines = _delivered(spark, data_dir, folder)
    delivered = publish(spark, _digests(books, lines), data_dir, "delivered_files")
    known = (read_current(spark, data_dir, LEDGER) if current_version(spark, data_dir, LEDGER)
             else spark.createDataFrame([], _LEDGER_SCHEMA))
    new = delivered.join(known, ["file_name", "format", "digest"], "left_anti")
    table_digest = hashlib.sha256(repr(table_version(spark, data_dir, PROFILES)).encode("utf-8")).hexdigest()
    new_profiles = known.where((F.col("format") == "table") & (F.col("digest") == table_digest)).isEmpty()

    brought, entries = [], []
    if new_profiles:
        brought.append(snapshots.profile_rows(raw_profiles(spark, data_dir)))
        entries.append(spark.createDataFrame([(PROFILES, "table", table_digest, "loaded", 0, 0)], _LEDGER_SCHEMA))
    if not new.isEmpty():
        rows, entry = _load_new(spark, data_dir, books, lines, new)
        brought += rows
        entries.append(entry)
    customers = customer_table(spark, data_dir, CUSTOMERS)
    if brought:
        for rows in brought[1:]:
            brought[0] = brought[0].unionByName(rows)
        customers.update(snapshots.newest_rows(brought[0]))
        for entry in entries:
            known = entry.unionByName(known.join(entry.select("file_name", "format"), ["file_name", "format"], "left_anti"))
        known = publish(spark, known, data_dir, LEDGER)

    source = F.when(F.col("source_rank") == snapshots.WORKBOOK, "xlsx").when(F.col("source_rank") == snapshots.CSV_EXPORT, "csv")
    current = customers.rows().groupBy("file_name", source.alias("format")).agg(F.count("*").alias("current_customers"))
    return (known.join(delivered, ["file_name", "format", "digest"], "left_semi").join(current, ["file_name", "format"], "left")
            .select("file_name", "format", "status", "loaded_rows", "refused_rows", F.coalesce("current_customers", F.lit(0)).alias("current_customers")))
