"""Workbook decoding: shared and inline strings, numbers, gaps, sheet choice."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import types as T
from churnscope.schema import BUSINESS_COLUMNS, BUSINESS_SCHEMA
from churnscope.sources import workbooks
from churnscope.sources.tables import read_current
from churnscope.sources.workbooks import (WorkbookError, decode_workbooks, read_sheet_rows, sheet_rows,
                                          read_workbooks)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook() -> bytes:
    """A two-sheet workbook made up for the test; the second sheet holds the data."""
    shared = (f'<sst xmlns="{MAIN}"><si><t>CustomerID</t></si><si><t>Gender</t></si>'
              f'<si><t>Tenure</t></si><si><t>Female</t></si><si><r><t>时尚</t></r><r><t>服饰</t></r></si>'
              "</sst>")
    cover = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
    data = (f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="D1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2"><v>50001</v></c><c r="B2" t="s"><v>3</v></c><c r="D2"><v>4.5</v></c></row>'
            '<row r="4"><c r="A4"><v>50002</v></c><c r="B4" t="inlineStr"><is><t> Male </t></is></c></row>'
            '<row r="5"><c r="A5"><v>50003</v></c><c r="B5" t="s"><v>4</v></c><c r="D5"><v>0</v></c></row>'
            "</sheetData></worksheet>")
    book = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="Cover" sheetId="1" r:id="rId1"/><sheet name="E Comm" sheetId="2" r:id="rId2"/>'
            "</sheets></workbook>")
    rels = (f'<Relationships xmlns="{PKG}">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
            "</Relationships>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/worksheets/sheet1.xml", cover)
        zf.writestr("xl/worksheets/sheet2.xml", data)
    return buf.getvalue()


def test_sheet_rows_decode_cells():
    rows = read_sheet_rows(_workbook(), "E Comm")
    assert rows[0] == (1, ["CustomerID", "Gender", None, "Tenure"])
    assert rows[1] == (2, [50001.0, "Female", None, 4.5])
    assert rows[2] == (4, [50002.0, " Male "])
    assert rows[3][1][1] == "时尚服饰"
    assert read_sheet_rows(_workbook())[0] == (1, [1.0])
    with pytest.raises(WorkbookError):
        read_sheet_rows(_workbook(), "Missing")


def test_refused_rows_and_files_are_returned_with_a_reason(spark):
    """The rows, with an error cell, a fraction and a word, are made up for the test."""
    sheet = (f'<worksheet xmlns="{MAIN}"><sheetData>'
             '<row r="1"><c r="A1" t="str"><v>CustomerID</v></c><c r="B1" t="str"><v>Tenure</v></c></row>'
             '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="e"><v>#N/A</v></c></row>'
             '<row r="3"><c r="A3"><v>1.5</v></c><c r="B3"><v>2</v></c></row>'
             '<row r="4"><c r="A4"><v>3</v></c><c r="B4" t="str"><v>long</v></c></row>'
             "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_workbook())) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
    files = spark.createDataFrame([("x/a.xlsx", bytearray(buf.getvalue())), ("b.xlsx", bytearray(b"no zip"))],
                                  "path string, content binary")
    got = {(r["source_file"], r["source_row"]): r for r in decode_workbooks(files).collect()}
    assert len(got) == 4
    good = got["a.xlsx", 2]
    assert (good["CustomerID"], good["Tenure"], good["reason"]) == (1, None, None)
    assert got["a.xlsx", 3]["reason"] == "CustomerID is not bigint"
    assert got["a.xlsx", 4]["reason"] == "Tenure is not double"
    assert got["b.xlsx", 0]["reason"].startswith("unreadable workbook")


def test_missing_value_texts_are_null(spark):
    """The rows are made up for the test."""
    sheet = (f'<worksheet xmlns="{MAIN}"><sheetData>'
             '<row r="1"><c r="A1" t="str"><v>CustomerID</v></c><c r="B1" t="str"><v>Tenure</v></c>'
             '<c r="C1" t="str"><v>CityTier</v></c><c r="D1" t="str"><v>Gender</v></c></row>'
             '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="str"><v>NA</v></c>'
             '<c r="C2" t="str"><v>N/A</v></c><c r="D2" t="str"><v>NA</v></c></row>'
             "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_workbook())) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
    files = spark.createDataFrame([("a.xlsx", bytearray(buf.getvalue()))], "path string, content binary")
    row = decode_workbooks(files).first()
    assert (row["CustomerID"], row["Tenure"], row["CityTier"], row["Gender"], row["reason"]) == (1, None, None, None, None)


def test_read_workbooks_folder(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-test-")
    with open(os.path.join(folder, "ecomm_a.xlsx"), "wb") as fh:
        fh.write(_workbook())
    schema = T.StructType([T.StructField("CustomerID", T.LongType()),
                           T.StructField("Tenure", T.DoubleType()),
                           T.StructField("Gender", T.StringType()),
                           T.StructField("Complain", T.LongType())])
    rows = {r["CustomerID"]: r for r in
            read_workbooks(spark, folder, sheet="E Comm", schema=schema).collect()}
    assert sorted(rows) == [50001, 50002, 50003]
    assert rows[50001]["Tenure"] == 4.5 and rows[50001]["Gender"] == "Female"
    assert rows[50002]["Tenure"] is None and rows[50002]["Gender"] == " Male "
    assert rows[50003]["source_row"] == 5 and rows[50003]["source_file"] == "ecomm_a.xlsx"
    assert rows[50003]["Complain"] is None
    with pytest.raises(WorkbookError):
        read_workbooks(spark, tempfile.mkdtemp(prefix="workbooks-empty-"))


def workbook_of(rows: list[list], numbered: bool = True) -> bytes:
    """A workbook whose second sheet holds the rows, made up for the test; without row and cell numbers if asked."""
    def cell(at: int, row: int, value) -> str:
        ref = f' r="{chr(65 + at)}{row}"' if numbered else ""
        return f"<c{ref}/>" if value is None else f'<c{ref} t="str"><v>{escape(str(value))}</v></c>' if isinstance(value, str) else f"<c{ref}><v>{value}</v></c>"

    lines = "".join(f'<row{f' r="{n}"' if numbered else ""}>' + "".join(cell(i, n, v) for i, v in enumerate(row)) + "</row>" for n, row in enumerate(rows, 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_workbook())) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>' if name.endswith("sheet2.xml") else old.read(name))
    return buf.getvalue()


def profile(customer, tenure=5) -> list:
    """A made-up profile row in the column order of the workbooks."""
    return [customer, 0, tenure, "Computer", 1, 6, "UPI", "Male", 3, 4, "Fashion", 2, "Single", 3, 0, 11, 1, 1, 5, 159.93]


@pytest.mark.parametrize("limit, reads", [(5_000, 1), (1, 2)])
def test_only_large_sheets_are_read_twice(monkeypatch, limit, reads):
    """Three made-up customers; the records are the same either way."""
    asked = []
    monkeypatch.setattr(workbooks, "BATCH_ROWS", limit)
    monkeypatch.setattr(workbooks, "sheet_rows", lambda *of: asked.append(1) or sheet_rows(*of))
    content = workbook_of([BUSINESS_COLUMNS, profile(1), profile(2), profile(3)])
    types = {f.name: f.dataType for f in BUSINESS_SCHEMA.fields}
    found = list(workbooks._workbook_records(content, "E Comm", types, True, "CustomerID"))
    assert [(r["source_row"], r["CustomerID"], r["reason"]) for r in found] == [(2, 1, None), (3, 2, None), (4, 3, None)]
    assert len(asked) == reads
