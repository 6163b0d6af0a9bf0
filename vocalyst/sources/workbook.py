"""Contract workbooks (.xlsx): the first sheet of every workbook in a folder as string columns.

Spark has no spreadsheet source, so the files are read with the ``binaryFile``
source (one row per file, spread over tasks) and each task unpacks its
workbooks with the standard library: an .xlsx file is a zip of XML parts. The
first row of the first sheet is the header; every later row becomes one output
row keyed by file name and sheet row number. Cell values are kept as text, the
way they were typed, and parsed later by the jobs.

Workbooks with different headers are stacked by column name; a column a workbook
lacks is null in its rows.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from vocalyst.session import ship_package
from vocalyst.sources.tables import read_table

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

CELL_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("source_row", LongType()),
    StructField("header", ArrayType(StringType())),
    StructField("values", ArrayType(StringType())),
])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """The text of a string node: its own and that of its formatted runs, without phonetic hints."""
    parts = [node.find("m:t", _NS), *node.findall("m:r/m:t", _NS)]
    return "".join(t.text or "" for t in parts if t is not None)


def _elements(archive: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """The elements named ``tag`` of one part of a workbook, each released before the next is read."""
    with archive.open(name) as part:
        events = ET.iterparse(part, events=("start", "end"))
        _, root = next(events)
        for event, element in events:
            if event == "end" and element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                element.clear()
                root.clear()


def stream_first_sheet(data: bytes) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """Sheet row number and cells of each row of the first sheet, read one row at a time.

    Cells are keyed by column, from 0: their text, and whether they hold a number.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        number = 0
        for row in _elements(z, target if target.startswith("xl/") else f"xl/{target}", "row"):
            number = int(row.get("r", number + 1))
            cells: dict[int, tuple[str | None, bool]] = {}
            column = -1
            for c in row.findall("m:c", _NS):
                ref = _CELL_REF.match(c.get("r", ""))
                column = _column_index(ref.group(1)) if ref else column + 1
                kind, v = c.get("t", "n"), c.find("m:v", _NS)
                if kind == "inlineStr":
                    value = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else None
                elif v is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "True" if v.text == "1" else "False"
                else:
                    value = v.text
                cells[column] = value, kind == "n"
            yield number, cells


def first_sheet_rows(data: bytes) -> list[tuple[int, list[str | None]]]:
    """(sheet row number, cell texts by column) of the first sheet of one workbook."""
    return [(number, [cells.get(i, (None, False))[0] for i in range(max(cells, default=-1) + 1)])
            for number, cells in stream_first_sheet(data)]


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(bytes(content))
            if not rows:
                continue
            header = [h if h is not None else "" for h in rows[0][1]]
            name = path.rsplit("/", 1)[-1]
            for number, values in rows[1:]:
                out.append((name, number, header, (values + [None] * len(header))[: len(header)]))
        yield pd.DataFrame(out, columns=["source_file", "source_row", "header", "values"])


def scan_cells(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of each workbook's first sheet: file, row number, header and values."""
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_read_files, CELL_SCHEMA)


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every workbook below ``folder`` as string columns named by the headers.

    Column names are the distinct header texts in first-seen order (one small
    aggregate over the headers, not over the rows).
    """
    cells = scan_cells(spark, folder, glob)
    headers = (
        cells.select(F.posexplode("header").alias("pos", "h"))
        .groupBy("h").agg(F.min("pos").alias("pos"))
        .orderBy("pos", "h")
        .collect()
    )
    names = [r.h for r in headers if r.h]
    # A workbook's first column with a given header supplies the value.
    return cells.select(
        "source_file", "source_row",
        *[F.get("values", F.array_position("header", F.lit(n)).cast("int") - 1).alias(n) for n in names],
    )


def workbook_rows(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of workbooks held as ``path`` and ``content``.

    One row per sheet row below the header: ``path``, ``source_row`` and ``cells``, a map from
    header to text. A workbook that cannot be read gives one row with only ``path`` and ``error``.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"], strict=True):
                try:
                    header, *rows = first_sheet_rows(bytes(content)) or [(1, [])]
                    out = [(path, n, {h: v for h, v in zip(header[1], values) if h}, None) for n, values in rows]
                except Exception as exc:  # kept as a row, so one bad file does not stop the others
                    out = [(path, None, None, f"{type(exc).__name__}: {exc}")]
                yield pd.DataFrame(out, columns=["path", "source_row", "cells", "error"]).astype({"source_row": "Int64"})

    return files.select("path", "content").mapInPandas(
        read, "path string, source_row long, cells map<string, string>, error string")


def contract_workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet of every stored contract workbook, as text cells by header."""
    return workbook_rows(read_table(spark, tables_dir, "contract_workbooks"))
