"""Contract workbooks with differing headers to one table of contract lines without customer names."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.functions.sales import customer_type, discount_percent, parse_decimal_comma
from vocalyst.plans.sales import UnboundRoleError, bind_roles
from vocalyst.session import materialize, ship_package, spread, work_dir
from vocalyst.sources.tables import read_table
from vocalyst.sources.workbook import stream_first_sheet

ROWS_PER_FRAME = 5000
_FIELDS = ["path", "sheet_row", "customer", "article", "revenue", "discount", "has_position", "reason"]

Cell = tuple[str | None, bool]


def _plain_number(cell: Cell) -> str | None:
    """A number cell written out in full, since files may hold it with an exponent; other cells as typed."""
    text, is_number = cell
    return format(Decimal(text), "f") if text and is_number else text


def workbook_lines(path: str, content: bytes) -> Iterator[tuple]:
    """The lines of one workbook, its roles bound by its own headers.

    A workbook that lacks a core role, or cannot be read to its end, gives a last row with the reason.
    """
    empty: Cell = (None, False)
    try:
        rows = stream_first_sheet(content)
        number, first = next(rows, (1, {}))
        titles = first if number == 1 else {}
        headers = [(titles.get(i, empty)[0] or "").strip().lower() for i in range(max(titles, default=-1) + 1)]
        roles = bind_roles(headers).require_core()
        at = {role: headers.index(name) for role, name, _ in roles.as_rows() if name is not None}
        for number, cells in rows:
            if any(text for text, _ in cells.values()):
                customer, article = (cells.get(at[r], empty)[0] or None for r in ("customer", "article"))
                revenue, discount = (_plain_number(cells.get(at[r], empty)) for r in ("revenue", "discount"))
                has_position = "position" in at and bool(cells.get(at["position"], empty)[0])
                yield path, number, customer, article, revenue, discount, has_position, None
    except UnboundRoleError as exc:
        yield path, None, None, None, None, None, None, str(exc)
    except Exception as exc:  # kept as a row, so one bad file does not stop the others
        yield path, None, None, None, None, None, None, f"not readable: {type(exc).__name__}: {exc}"


def import_workbooks(files: DataFrame, lines_path: str, set_aside_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the contract lines of all ``files`` (``path``, ``content``) and the list of unusable workbooks.

    Lines: ``path, sheet_row, customer_type, article, revenue, discount_pct, has_position``. Unusable
    workbooks: ``path, reason``; a missing core role is named. Sheets are read row by row inside the tasks.
    Customer names are turned into types before anything is written.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=_FIELDS).astype({"sheet_row": "Int64", "has_position": "boolean"})

        rows: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for row in workbook_lines(path, bytes(content or b"")):
                    rows.append(row)
                    if len(rows) == ROWS_PER_FRAME:
                        yield frame(rows)
                        rows = []
        yield frame(rows)

    found = materialize(spread(files.select("path", "content")).mapInPandas(
        read, "path string, sheet_row long, customer string, article string, revenue string, discount string, "
              "has_position boolean, reason string",
    ).select(
        "path", "sheet_row", customer_type("customer").alias("customer_type"), "article",
        parse_decimal_comma("revenue").cast("double").alias("revenue"),
        discount_percent("discount").cast("double").alias("discount_pct"), "has_position", "reason"))
    spark = files.sparkSession
    found.where("reason is not null").select("path", "reason").write.mode("overwrite").parquet(set_aside_path)
    set_aside = spark.read.parquet(set_aside_path)
    # A sheet can turn out to be damaged after some of its lines were read.
    found.where("reason is null").drop("reason").join(set_aside, "path", "left_anti").write.mode("overwrite").parquet(
        lines_path)
    return spark.read.parquet(lines_path), set_aside


def contract_workbook_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all usable contract workbooks in one table, without customer names."""
    lines, _ = import_workbooks(read_table(spark, tables_dir, "contract_workbooks"),
                                work_dir(spark, "workbook-lines"), work_dir(spark, "workbooks-set-aside"))
    return lines
