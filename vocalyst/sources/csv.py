"""Semicolon-separated CSV files as written and read by spreadsheet users.

Dialect: ``;`` separator, header row, ``"`` quoting with doubled quotes, UTF-8
with a byte-order mark. Readers are lenient the way spreadsheet exports need:
short rows are padded with nulls, rows with more fields than the header are
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BOM = "\ufeff"
_OVERFLOW = "_vocalyst_overflow"
_RAW = "_vocalyst_raw"

_WRITE_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file or folder, BOM removed."""
    cols = spark.read.options(**_READ_OPTIONS).csv(path).columns
    return [c.lstrip(BOM) for c in cols]


def _rows(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, Column]:
    """All rows with their columns as strings, and whether a row has more fields than ``columns``."""
    schema = StructType([StructField(c, StringType()) for c in [*columns, _OVERFLOW, _RAW]])
    df = spark.read.options(**_READ_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=_RAW).schema(schema).csv(path)
    # One field too many fits the schema, so no raw record is kept. Other rows are told by their separators,
    # since extra fields can be empty.
    bare = F.regexp_replace(_RAW, '"[^"]*"', "")
    separators = F.length(bare) - F.length(F.replace(bare, F.lit(";"), F.lit("")))
    return df, F.col(_OVERFLOW).isNotNull() | F.col(_RAW).isNull() | (separators >= len(columns))


def read_csv_lenient(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """All columns as strings; rows with too many fields are skipped, short rows padded with nulls."""
    df, too_long = _rows(spark, path, columns or header_of(spark, path))
    return df.where(~too_long).drop(_OVERFLOW, _RAW)


def read_csv_strict(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Like :func:`read_csv_lenient`, but a row with too many fields fails the read."""
    df, too_long = _rows(spark, path, columns or header_of(spark, path))
    check = F.when(too_long, F.raise_error(F.lit("row has more fields than the header"))).isNull()
    return df.where(check).drop(_OVERFLOW, _RAW)


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None, skip_empty: bool = False,
              bom: bool = True) -> bool:
    """Overwrite ``path`` with ``df`` as CSV; returns whether anything was written.

    ``headers`` maps columns to the header names written (in that order). With
    ``skip_empty`` an empty input leaves the previous output untouched.
    """
    if skip_empty and df.isEmpty():
        return False
    out = df.select(*[F.col(c).alias(h) for c, h in headers.items()]) if headers else df
    if bom and out.columns:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return True
