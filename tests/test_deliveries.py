"""Loading deliveries into the stored customer table; all profiles are made up for the test."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnscope.operators import snapshots
from churnscope.plans.deliveries import  load_deliveries
from churnscope.schema import BUSINESS_COLUMNS, PROFILE_SCHEMA
from churnscope.sources.bucketed import BucketedTable
from churnscope.sources.tables import publish, read_current
from tests.test_workbooks import profile, workbook_of

HEADER = ",".join(BUSINESS_COLUMNS)
DAY = datetime(2026, 5, 1)


def line(customer, tenure) -> str:
    return ",".join("" if v is None else str(v) for v in profile(customer, tenure))


@pytest.fixture()
def delivery(spark, tmp_path):
    """Customers 1 to 4 in the profile table, two good workbooks, two good exports and four unusable files."""
    rows = [tuple([c, 0, 1.0, *map(lambda v, f: float(v) if f.dataType.typeName() == "double" else v, profile(c)[3:], PROFILE_SCHEMA.fields[3:20])],)
            + ("old.xlsx", c, DAY, DAY) for c in (1, 2, 3, 4)]
    spark.createDataFrame(rows, PROFILE_SCHEMA).write.parquet(str(tmp_path / "churn_profiles.parquet"))
    books = [("a.xlsx", DAY, workbook_of([BUSINESS_COLUMNS, profile(1, 11), profile(2, 11), profile(None)])),
             ("b.xlsx", datetime(2026, 4, 1), workbook_of([BUSINESS_COLUMNS, profile(3, 12)])),
             ("broken.xlsx", DAY, b"no workbook"), ("header.xlsx", DAY, workbook_of([BUSINESS_COLUMNS[:-1], profile(9)]))]
    spark.createDataFrame([(n, t, bytearray(c)) for n, t, c in books], "file_name string, extracted_at timestamp, content binary").write.parquet(
        str(tmp_path / "profile_workbooks.parquet"))
    files = {"profile_export_20260501_1.csv": ["\ufeff" + HEADER, line(2, 21), line(7, 21), "8,0"],
             "profile_export_20260501_2.csv": [HEADER, line(7, 22)],
             "profile_export_20260502_3.csv": [HEADER.replace("Churn", "churn"), line(1, 23)], "undated.csv": [HEADER, line(1, 24)]}
    lines = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "profile_csv_lines.parquet"))
    return tmp_path


EXPECTED = {("a.xlsx", "xlsx", "loaded", 2, 1, 1), ("b.xlsx", "xlsx", "loaded", 1, 0, 0), ("broken.xlsx", "xlsx", "refused", 0, 0, 0),
            ("header.xlsx", "xlsx", "refused", 0, 0, 0), ("profile_export_20260501_1.csv", "csv", "loaded", 2, 1, 1),
            ("profile_export_20260501_2.csv", "csv", "loaded", 1, 0, 1), ("profile_export_20260502_3.csv", "csv", "refused", 0, 0, 0),
            ("undated.csv", "csv", "refused", 0, 0, 0)}


def test_deliveries_from_a_folder(spark, delivery, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    (folder / "new.xlsx").write_bytes(workbook_of([BUSINESS_COLUMNS, profile(50, 3)]))
    (folder / "profile_export_20300101_9.csv").write_bytes(f"\ufeff{HEADER}\r\n{line(1, 40)}\r\n\r\n{line(60, 41)}".encode())
    got = {tuple(r) for r in load_deliveries(spark, str(delivery), str(folder)).collect()}
    assert got == {("new.xlsx", "xlsx", "loaded", 1, 0, 1), ("profile_export_20300101_9.csv", "csv", "loaded", 2, 0, 2)}


def files_of(table: BucketedTable) -> dict[int, set]:
    return {b: {(p.name, p.stat().st_mtime_ns) for p in Path(f.removeprefix("file:")).iterdir()} for b, f in table.folders.items()}


def test_an_update_leaves_untouched_buckets_alone(spark, tmp_path):
    def table():
        return BucketedTable(spark, str(tmp_path / "t"), snapshots.CUSTOMER_SCHEMA, "CustomerID", snapshots.CUSTOMER_ORDER, buckets=8)

    def rows(first, last, day, city):
        columns = {"CustomerID": "id", "CityTier": f"{city}L", "snapshot_at": f"timestamp '{day}'", "source_rank": "1"}
        return spark.range(first, last).selectExpr(*[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                                                     for f in snapshots.CUSTOMER_SCHEMA.fields])

    assert table().rows().count() == 0
    assert table().update(rows(0, 200, "2026-01-02", 1)) == list(range(8))
    before = files_of(table())
    changed = table().update(rows(5, 6, "2026-01-03", 2))
    after = files_of(table())
    assert len(changed) == 1 and [b for b in before if before[b] != after[b]] == changed
    assert table().update(rows(5, 6, "2026-01-03", 2)) == [] == table().update(rows(0, 200, "2026-01-01", 3))
    assert table().update(rows(5, 6, "2026-01-03", 4)) == changed  # corrected, as new as before
    assert {r["CityTier"]: r["n"] for r in table().rows().groupBy("CityTier").agg(F.count("*").alias("n")).collect()} == {1: 199, 4: 1}
