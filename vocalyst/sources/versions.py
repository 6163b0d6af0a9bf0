"""Versioned Parquet tables: each write is a new ``v=<number>`` folder below the table path.

Readers take the newest version with a ``_SUCCESS`` marker, so a reader never
sees a half-written result and a failed write leaves the previous version in
place. Rewriting the same version number replaces it, which makes a retried
write idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers below ``table`` that finished writing, ascending."""
    jvm, root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append(int(name[2:]))
    return sorted(found)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:012d}"


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of ``table``."""
    versions = complete_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no complete version below {table}")
    return spark.read.parquet(version_path(table, versions[-1]))


def write_version(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(table, version))
