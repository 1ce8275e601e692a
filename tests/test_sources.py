"""CSV round trips and parsing of raw CSV export lines."""

from __future__ import annotations

import os
import tempfile

from churnscope.schema import BUSINESS_COLUMNS
from churnscope.sources.csv_io import read_csv, write_csv
from churnscope.sources.tables import nan_to_null

HEADER = ",".join(BUSINESS_COLUMNS)
GOOD = "1,0,14,Mobile Phone,3,25,Debit Card,Male,4,5,Laptop & Accessory,3,Married,3,0,13,1,1,3,170.28"


def test_csv_round_trip_keeps_text_quotes_and_nulls(spark):
    # Values made up for the test: commas, quotes, spaces, Chinese, empty and null.
    rows = [(1, "a,b", ' "quoted" ', "时尚服饰", 1.5), (2, "", None, " lead", None),
            (3, "line\nbreak", "x", "trail ", 0.1)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df.coalesce(1), path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        assert fh.read(1) == "\ufeff"
    back = read_csv(spark, path, df.schema)
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 2.5), (3, None)], "k long, x double")
    got = {r["k"]: r["x"] for r in nan_to_null(df).collect()}
    assert got == {1: None, 2: 2.5, 3: None}


def test_changed_table_is_noticed_through_a_scheme(spark, tmp_path):
    from churnscope.sources.tables import read_table, table_version

    folder = tmp_path.as_uri()
    spark.range(5).write.parquet(f"{folder}/ids")
    before = table_version(spark, folder, "ids")
    assert read_table(spark, folder, "ids").count() == 5
    spark.range(7).write.mode("append").parquet(f"{folder}/ids")
    assert table_version(spark, folder, "ids") != before


def test_null_and_empty_slices_stay_apart(spark, tmp_path):
    from churnscope.sources.csv_io import write_csv_partitioned

    rows = spark.createDataFrame([("a", 1), ("", 2), (None, 3)], "kind string, n int")
    write_csv_partitioned(rows, str(tmp_path / "out"), "kind")
    assert len([p for p in (tmp_path / "out").iterdir() if p.name.startswith("slice=")]) == 3
