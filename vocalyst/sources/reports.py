"""The report store: Markdown reports kept as a table of (report_id, kind, created_at, markdown)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "report_id bigint, kind string, created_at timestamp, markdown string"


def load_reports(spark: SparkSession, store: str) -> DataFrame:
    """All stored reports (an empty table when the store does not exist yet)."""
    try:
        return spark.read.parquet(store)
    except Exception as exc:  # a missing path is an empty store
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], REPORT_SCHEMA)
        raise


def store_reports(spark: SparkSession, store: str, kind: str, markdown: DataFrame,
                  created_at: dt.datetime | None = None) -> DataFrame:
    """Append the ``markdown`` column of each row as a new report of ``kind``.

    Ids continue after the largest stored id. Returns the new rows as read back
    from the store, so a report written by a model is not generated again.
    """
    existing = load_reports(spark, store)
    next_id = existing.agg(F.coalesce(F.max("report_id"), F.lit(0)).alias("m")).first()["m"]
    when = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    new = markdown.select(
        (F.lit(next_id) + F.row_number().over(_single_order())).cast("bigint").alias("report_id"),
        F.lit(kind).alias("kind"), when.alias("created_at"), "markdown",
    )
    new.write.mode("append").parquet(store)
    return spark.read.parquet(store).where(F.col("report_id") > F.lit(next_id))


def _single_order():
    from pyspark.sql import Window

    # Reports are written a handful at a time; ordering them needs no partitioning.
    return Window.orderBy("markdown")


def read_markdown_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Existing ``.md`` report files as store rows (one report per file)."""
    # Keyword arguments: text() would otherwise reset ``wholetext`` to its default.
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.md")
    return files.select(
        F.lit(None).cast("bigint").alias("report_id"), F.lit(kind).alias("kind"),
        F.lit(None).cast("timestamp").alias("created_at"), F.col("value").alias("markdown"),
    )
