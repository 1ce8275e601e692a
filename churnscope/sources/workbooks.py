"""Ingest a folder of profile workbooks (.xlsx) into the raw profile table.

Spark has no Excel source, so the files are loaded with the ``binaryFile``
source and decoded on the executors by ``mapInPandas``: a workbook is a zip
of XML parts, read with ``zipfile`` and ``xml.etree``.  Each file is decoded
by one task (a workbook cannot be split), and many files are dealt out over all
tasks.  Row 1 of the chosen sheet (the first, or a named one) is the header;
each later row becomes one output row with its workbook name and sheet row.

A sheet is read as a stream, first to see that it is whole.  The rows of a small
one are held meanwhile; a larger one is read again to hand on its rows in
batches, so memory does not grow with its rows.  A file that
cannot be read is refused as a whole and never stops the others.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnscope.schema import BUSINESS_SCHEMA
from churnscope.sources.csv_lines import NULL_TOKENS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Records of a workbook that are handed on at once.
BATCH_ROWS = 5_000


class WorkbookError(ValueError):
    """A workbook is missing, unreadable, or lacks the requested sheet."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str | None) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        raise WorkbookError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next(
        (s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise WorkbookError(f"no sheet named {sheet!r}")
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise WorkbookError("sheet relationship not found")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    """The texts that cells refer to by number."""
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as part:
        found = []
        for _, node in ET.iterparse(part):
            if node.tag == f"{{{_NS['m']}}}si":
                found.append(_text(node))
                node.clear()
        return found


def _cell_value(cell, shared: list[str]):
    kind, v = cell.get("t", "n"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        inline = cell.find("m:is", _NS)
        return None if inline is None else _text(inline)
    if v is None or v.text is None or kind == "e":  # an error such as #N/A is no value
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text == "1"
    return v.text if kind == "str" else float(v.text)


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, list]]:
    """(sheet row number, cell values) of one workbook sheet, empty cells as None, read as a stream.

    Rows and cells without a number of their own follow the one before.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared, number = _shared_strings(zf), 0
    with zf.open(_sheet_path(zf, sheet)) as part:
        events = ET.iterparse(part, events=("start", "end"))
        parents = []
        for event, node in events:
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag != f"{{{_NS['m']}}}row":
                continue
            number = int(node.get("r", number + 1))
            cells: dict[int, object] = {}
            at = -1
            for cell in node.findall("m:c", _NS):
                ref = _CELL_REF.match(cell.get("r", ""))
                at = _column_index(ref.group(1)) if ref else at + 1
                cells[at] = _cell_value(cell, shared)
            used = [i for i, value in cells.items() if value is not None]
            yield number, [cells.get(i) for i in range(max(used) + 1 if used else 0)]
            parents[-1].remove(node)


def read_sheet_rows(content: bytes, sheet: str | None = None) -> list[tuple[int, list]]:
    """All rows of one workbook sheet at once."""
    return list(sheet_rows(content, sheet))


def _convert(value, dtype: T.DataType):
    if value is None or value in NULL_TOKENS:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(dtype, T.LongType):
        f = float(value)
        if not f.is_integer():
            raise ValueError(f"{value} is no integer")
        return int(f)
    return float(value)


def _record(values: list, places: dict[str, int], types: dict[str, T.DataType]) -> dict:
    """Typed values of a sheet row, with the first column that cannot be read as reason."""
    record = {"reason": None}
    for name, dtype in types.items():
        at = places.get(name, len(values))
        try:
            record[name] = _convert(values[at], dtype) if at < len(values) else None
        except ValueError:
            record[name] = None
            record["reason"] = record["reason"] or f"{name} is not {dtype.simpleString()}"
    return record


def _column_places(header: list, types: dict[str, T.DataType], exact_header: bool) -> dict[str, int]:
    """Where each known column stands in the sheet."""
    names = [str(h).lstrip("\ufeff") if h is not None else None for h in header]
    if exact_header and names != list(types):
        raise WorkbookError("the header does not name the expected columns in order")
    places = {h: i for i, h in enumerate(names) if h in types}
    if not places:
        raise WorkbookError("no known column in the header")
    return places


def _workbook_records(content: bytes, sheet: str | None, types: dict[str, T.DataType], exact_header: bool, key: str | None) -> Iterator[dict]:
    """Records of one workbook; a single record of row 0 says why a whole file is refused."""
    try:
        places, held = None, []
        for row in sheet_rows(content, sheet):
            if places is None:
                places = _column_places(row[1], types, exact_header)
            elif held is not None:
                held.append(row)
                if len(held) > BATCH_ROWS:
                    held = None
        if places is None:
            raise WorkbookError("no header")
    except Exception as error:  # whatever is wrong inside a foreign file, it is that file which is refused
        yield {"source_row": 0, "reason": f"unreadable workbook: {error}"}
        return
    if held is None:
        held = sheet_rows(content, sheet)
        next(held)
    for number, values in held:
        if any(v is not None and v != "" for v in values):
            record = _record(values, places, types)
            if key and record[key] is None:
                record["reason"] = record["reason"] or f"null {key}"
            yield {"source_row": number, **record}


def decode_workbooks(files: DataFrame, schema: T.StructType = BUSINESS_SCHEMA, sheet: str | None = None,
                     exact_header: bool = False, key: str | None = None) -> DataFrame:
    """Rows of (path, content) workbook files, typed, plus source_file, source_row and reason.

    Header cells name the columns; columns are matched by name, so their
    order in the sheet does not matter, unless ``exact_header`` asks for exactly
    the columns of the schema in order.  A missing column is null, and so are
    texts such as ``NA`` that stand for a missing value, as in the CSV exports.
    ``reason`` is null for good rows; a row without a value for ``key``, if
    given, is refused.  A file that cannot be read gives one row, with
    ``source_row`` 0 and the reason.
    """
    out_schema = T.StructType(list(schema.fields) + [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("source_row", T.LongType(), False),
        T.StructField("reason", T.StringType())])
    types = {f.name: f.dataType for f in schema.fields}

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for records in batched(_workbook_records(bytes(content), sheet, types, exact_header, key), BATCH_ROWS):
                    frame = pd.DataFrame(list(records), columns=out_schema.fieldNames(), dtype=object)
                    frame["source_file"] = posixpath.basename(str(path))
                    yield frame

    # Files that lie together in one table file are spread over all tasks.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "content").repartition(tasks, "path").mapInPandas(decode, out_schema)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``*.xlsx`` files of a folder: path, modificationTime, length and content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None,
                   schema: T.StructType = BUSINESS_SCHEMA, **options) -> DataFrame:
    """Decode every ``*.xlsx`` of a folder; a missing folder or no workbook is an error."""
    files = workbook_files(spark, folder)
    if files.limit(1).count() == 0:
        raise WorkbookError(f"no workbooks in {folder}")
    return decode_workbooks(files, schema, sheet, **options)
