"""Raw input files: survey exports (CSV) and ticket folder trees (HTML).

Both produce the same tables the jobs read (``survey_rows``, ``ticket_files``), so
a job runs the same on files as on stored tables.

Survey exports are parsed per file inside tasks with the standard ``csv`` module:
fields are kept by position, quoted fields may span lines, and the record number
within the file is kept as ``line_no`` (1 is the header). Spark's CSV source maps
fields to a fixed schema and loses the record number, which positional access
needs.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from vocalyst.session import ship_package

SURVEY_ROW_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("form", StringType()),
    StructField("fields", ArrayType(StringType())),
    StructField("received_at", TimestampType()),
])


def _parse_exports(form: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content, modified in zip(pdf["path"], pdf["content"], pdf["modificationTime"]):
                # Bad bytes become U+FFFD; a byte-order mark before the header is dropped.
                text = bytes(content).decode("utf-8", errors="replace").lstrip("\ufeff")
                name = path.rsplit("/", 1)[-1]
                for number, fields in enumerate(csv.reader(io.StringIO(text, newline=""), delimiter=";"), start=1):
                    out.append((name, number, form, fields, modified))
            yield pd.DataFrame(out, columns=["source_file", "line_no", "form", "fields", "received_at"])

    return run


def scan_survey_exports(spark: SparkSession, folder: str, form: str, glob: str = "*.csv") -> DataFrame:
    """Survey export files of one form as ``survey_rows``: file, line number, form, fields, file time.

    A missing folder gives no rows.
    """
    if not _exists(spark, folder):
        return spark.createDataFrame([], SURVEY_ROW_SCHEMA)
    ship_package(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .load(folder).select("path", "content", "modificationTime")
    )
    return files.mapInPandas(_parse_exports(form), SURVEY_ROW_SCHEMA)


HTML_GLOB = "*.[hH][tT][mM][lL]"


def scan_ticket_tree(spark: SparkSession, root: str) -> DataFrame:
    """All ``.html`` files below ``root`` (any letter case, not ``.htm``) as ``ticket_files``.

    ``path`` is relative to ``root``, so its folder part is the product module.
    Spark's file listing skips names starting with ``_`` or ``.``.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", HTML_GLOB)
        .option("recursiveFileLookup", "true").load(root)
    )
    prefix = _qualified(spark, root) + "/"
    # Listed paths are qualified URIs (file:/..., s3a://...); the part below the root is kept.
    relative = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
    return files.select(
        F.coalesce(relative, F.col("path")).alias("path"), "content", F.col("modificationTime").alias("modified_at")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def scan_survey_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Survey exports of several forms, e.g. ``{"A": path_a, "B": path_b}``, stacked by column name.

    Every line of every form is kept (duplicates included); each keeps its form, so
    the jobs take customer and text from the right positions.
    """
    stacked = None
    for form, folder in folders.items():
        rows = scan_survey_exports(spark, folder, form)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked if stacked is not None else spark.createDataFrame([], SURVEY_ROW_SCHEMA)
