"""Current-state tables: the latest profile per customer and CSV upserts.

"Latest" is a ``max`` over a struct whose leading fields are the ordering
keys, grouped by customer.  ``max`` is a partial aggregate, so each task keeps
one candidate per customer before the shuffle; no window sorts a customer's
history, and a customer holding a third of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators.listings import latest_per_key
from churnscope.schema import BUSINESS_COLUMNS, BUSINESS_SCHEMA
from churnscope.sources.csv_lines import snapshot_time_of_file

# Tie-break order of profile snapshots: latest extraction, then latest
# arrival, then greatest workbook name and sheet row.
SNAPSHOT_ORDER = ["extracted_at", "loaded_at", "source_file", "source_row"]


def latest_profile_snapshot(profiles: DataFrame) -> DataFrame:
    """One row per customer: the latest snapshot, whatever the arrival order."""
    latest = latest_per_key(profiles.select(*BUSINESS_COLUMNS, *SNAPSHOT_ORDER), "CustomerID",
                            SNAPSHOT_ORDER)
    return latest.select(*BUSINESS_COLUMNS, "extracted_at", "source_file")


# What makes one row of a customer newer than another, whichever source it came
# from: the time of the snapshot, then the source (a CSV export beats a delivered
# workbook, which beats the profile table), arrival in the profile table, file and line.
CUSTOMER_ORDER = ["snapshot_at", "source_rank", "loaded_at", "file_name", "line_no"]
PROFILE_TABLE, WORKBOOK, CSV_EXPORT = 0, 1, 2

CUSTOMER_SCHEMA = T.StructType(
    list(BUSINESS_SCHEMA.fields)
    + [T.StructField("snapshot_at", T.TimestampType()), T.StructField("source_rank", T.IntegerType()),
       T.StructField("loaded_at", T.TimestampType()), T.StructField("file_name", T.StringType()),
       T.StructField("line_no", T.LongType())])


def customer_rows(rows: DataFrame, source: int, snapshot_at: str | Column, file_name: str = "file_name",
                  line_no: str = "line_no") -> DataFrame:
    """Profile rows of one source in the columns of the customer table."""
    arrived = F.col("loaded_at") if source == PROFILE_TABLE else F.lit(None)
    return rows.select(*BUSINESS_COLUMNS, (F.col(snapshot_at) if isinstance(snapshot_at, str) else snapshot_at).alias("snapshot_at"),
                       F.lit(source).alias("source_rank"), arrived.cast("timestamp").alias("loaded_at"),
                       F.col(file_name).alias("file_name"), F.col(line_no).alias("line_no"))


def profile_rows(profiles: DataFrame) -> DataFrame:
    """The rows of the profile table as customer rows."""
    return customer_rows(profiles, PROFILE_TABLE, "extracted_at", "source_file", "source_row")


def csv_rows(lines: DataFrame) -> DataFrame:
    """The good lines of CSV exports as customer rows, at midnight of the date in the file's name."""
    return customer_rows(lines, CSV_EXPORT, snapshot_time_of_file(F.col("file_name")))


def newest_rows(rows: DataFrame) -> DataFrame:
    """One customer row per CustomerID, the newest whatever the order of arrival."""
    return latest_per_key(rows, "CustomerID", CUSTOMER_ORDER)
