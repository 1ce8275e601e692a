"""CSV files of any layout, on small files made up for the test."""

from __future__ import annotations

import os
import tempfile

from churnscope.plans import csv_tables
from churnscope.sources import headed_csv
from churnscope.sources.tables import read_current

SCHEMA = "file_name string, line_no bigint, line string"


def _found(spark, lines):
    table = spark.createDataFrame(lines, SCHEMA)
    names = headed_csv.headers(table)
    split = headed_csv.split_lines(table, names)
    columns = headed_csv.describe_columns(names, split.where("reason IS NULL"))
    return ([tuple(r)[1:] for r in columns.orderBy("file_name", "position").collect()],
            {(r["file_name"], r["line_no"]): r["reason"] for r in split.where("reason IS NOT NULL").collect()}, split)


def test_types_follow_the_values(spark):
    columns, refused, _ = _found(spark, [
        ("a", 1, "\ufeffid,big,rate,\"note, long\",none,signed\r"),
        ("a", 2, '1,9223372036854775808,1e-3,"say ""hi""",NA,+5\r'),
        ("a", 3, '-2,7,.5,None,"null",-5'),
        ("a", 4, "   "), ("a", 5, None),
        ("a", 6, "3"),
        ("a", 7, "1,2,3,4,5,6,7")])
    assert columns == [
        (1, "id", "bigint", 3, 0), (2, "big", "double", 2, 1), (3, "rate", "double", 2, 1),
        (4, "note, long", "string", 1, 2), (5, "none", "double", 0, 3), (6, "signed", "bigint", 2, 1)]
    assert refused == {("a", 7): headed_csv.TOO_MANY_FIELDS}


def test_numbers_with_spaces_are_text_and_files_do_not_mix(spark):
    columns, refused, _ = _found(spark, [
        ("a", 1, "x"), ("a", 2, " 1"), ("a", 3, "2"), ("b", 1, "x,y"), ("b", 2, "2"), ("b", 2, "2"),
        ("header only", 1, "p"), ("headless", 2, "1"), ("blank header", 1, " "), ("blank header", 2, "1"), (None, 2, "1"), ("b", None, "3")])
    assert columns == [(1, "x", "string", 2, 0), (1, "x", "bigint", 2, 0), (2, "y", "double", 0, 2), (1, "p", "double", 0, 0)]
    assert refused == {("headless", 2): headed_csv.NO_HEADER, ("blank header", 2): headed_csv.NO_HEADER,
                       (None, 2): headed_csv.NO_HEADER, ("b", None): headed_csv.NO_LINE_NUMBER}
    assert _found(spark, [])[:2] == ([], {})


def test_a_folder_becomes_typed_tables(spark):
    folder, out = tempfile.mkdtemp(prefix="csv-in-"), tempfile.mkdtemp(prefix="csv-tables-")
    files = {"one.csv": "file_name,price (yuan),Price (yuan),,n;m\nx,1.5,2,3,4\ny,NA,5,6,7\n",
             "two.csv": "file_name,price (yuan),Price (yuan),,n;m\nz,2.5,8,9,10\n", "three.csv": "a,b\n1,2\n1,2,3\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    columns = csv_tables.read_any_csv(spark, out, folder)
    assert columns.count() == 12
    layout = {r["file_name"]: r["layout"] for r in read_current(spark, out, "csv_table_files").collect()}
    assert layout["one.csv"] == layout["two.csv"] != layout["three.csv"]
    table = read_current(spark, out, f"csv_tables/{layout['one.csv']}")
    assert table.dtypes == [("file_name", "string"), ("line_no", "bigint"), ("file_name_1", "string"), ("price (yuan)", "double"),
                            ("Price (yuan)_3", "bigint"), ("column_4", "bigint"), ("n;m", "bigint")]
    assert sorted(map(tuple, table.collect()), key=str) == [
        ("one.csv", 2, "x", 1.5, 2, 3, 4), ("one.csv", 3, "y", None, 5, 6, 7), ("two.csv", 2, "z", 2.5, 8, 9, 10)]
    assert [tuple(r) for r in read_current(spark, out, "csv_table_quarantine").select("file_name", "line_no", "line").collect()] == [("three.csv", 3, "1,2,3")]
