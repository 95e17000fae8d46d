"""Bulk reading of spreadsheet workbooks (.xlsx) from a folder.

A folder of workbooks is read as binary files; each task decodes its
workbooks with the standard library (``zipfile`` and ``xml.etree``) and
emits one row per non-empty cell ``(path, sheet, row, col, text)``.
Everything after that (choosing a cell range, turning cells into columns,
typing) is ordinary Spark work, so many files and large files spread over
the cluster.  A single workbook must fit in a task's memory.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from terrastat.session import ship_with_tasks

CELL_SCHEMA = "path string, sheet string, row int, col int, text string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_CHUNK = 100_000


def column_index(letters: str) -> int:
    """'A' -> 1, 'R' -> 18, 'AB' -> 28."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def parse_range(a1: str) -> tuple[int, int, int, int | None]:
    """'A8:R5603' -> (first col, first row, last col, last row); 'A8:R' leaves the end open."""
    m = re.fullmatch(r"([A-Z]+)(\d+):([A-Z]+)(\d*)", a1.strip().upper())
    if not m:
        raise ValueError(f"not a cell range: {a1!r}")
    last_row = int(m.group(4)) if m.group(4) else None
    return column_index(m.group(1)), int(m.group(2)), column_index(m.group(3)), last_row


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(content: bytes, sheets: set[str] | None = None) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, col, text) of every non-empty cell of the workbook."""
    book = zipfile.ZipFile(io.BytesIO(content))
    names = set(book.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.findall("m:si", _NS)]
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL)}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    for sheet in workbook.find("m:sheets", _NS):
        name = sheet.get("name")
        if sheets is not None and name not in sheets:
            continue
        target = targets[sheet.get(f"{{{_REL_NS}}}id")].lstrip("/")
        member = target if target.startswith("xl/") else "xl/" + target
        for _, row in ElementTree.iterparse(io.BytesIO(book.read(member))):
            if row.tag != f"{{{_NS['m']}}}row":
                continue
            row_no = int(row.get("r")) if row.get("r") else None
            col_no = 0
            for cell in row.findall("m:c", _NS):
                ref = cell.get("r")
                if ref:
                    letters, digits = _CELL_REF.fullmatch(ref).groups()
                    col_no, row_no = column_index(letters), int(digits)
                else:
                    col_no += 1
                kind = cell.get("t")
                if kind == "inlineStr":
                    value = _text_of(cell)
                else:
                    v = cell.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else v.text
                yield name, row_no, col_no, value
            row.clear()


def _cells_of_files(batches: Iterator[pd.DataFrame], sheets: set[str] | None) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            rows = []
            for sheet, r, c, text in workbook_cells(bytes(content), sheets):
                rows.append((path, sheet, r, c, text))
                if len(rows) >= _CHUNK:
                    yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "text"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "text"])


def read_cells(spark: SparkSession, folder: str, sheets: list[str] | None = None,
               glob: str = "*.xlsx") -> DataFrame:
    """One row per non-empty cell of every workbook under ``folder``."""
    wanted = set(sheets) if sheets else None
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(folder).select("path", "content"))
    return files.mapInPandas(lambda it: _cells_of_files(it, wanted), CELL_SCHEMA)


def _typed(text, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        # Whole numbers may be stored as '4226' or '4226.0'.
        as_double = text.try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double.cast(data_type))
        return F.coalesce(text.try_cast(data_type), whole)
    return text.try_cast(data_type)


def sheet_range(cells: DataFrame, cell_range: str, schema: T.StructType, sheet: str | None = None,
                keep_position: bool = False) -> DataFrame:
    """The cells of a fixed range as typed columns, named by position.

    Column i of ``schema`` takes the range's i-th column; a row of the
    range becomes a row when it has at least one non-empty cell.  Values
    that do not parse as the column type become NULL.
    """
    first_col, first_row, last_col, last_row = parse_range(cell_range)
    if len(schema.fields) != last_col - first_col + 1:
        raise ValueError("the schema needs one field per column of the range")
    inside = cells.where((F.col("row") >= first_row) & F.col("col").between(first_col, last_col))
    if last_row is not None:
        inside = inside.where(F.col("row") <= last_row)
    if sheet is not None:
        inside = inside.where(F.col("sheet") == sheet)
    wide = inside.groupBy("path", "sheet", "row").agg(
        *[F.max(F.when(F.col("col") == first_col + i, F.col("text"))).alias(f"_c{i}")
          for i in range(len(schema.fields))])
    typed = [_typed(F.col(f"_c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    position = [F.col("path"), F.col("sheet"), F.col("row")] if keep_position else []
    return wide.select(*position, *typed)


ship_with_tasks(sys.modules[__name__])
