"""Keyed upsert into a bucketed Parquet table.

The target table is partitioned by a hash bucket of one key column (for contract
lines, the source file). A merge reads only the buckets its input touches,
reduces current and new rows to one row per key (the greatest ``order_by`` wins,
the whole row breaks ties, so arrival order does not matter), and replaces just
those bucket folders with dynamic partition overwrite. Reloading one workbook
therefore rewrites one bucket, not the table. The reduction is a partial and
final ``max`` per key, so repeated keys collapse before the shuffle.

The merged rows are materialized in the checkpoint folder before the write, so
the job never reads files it is replacing. Merging the same input again yields
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalyst.session import materialize

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def latest_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (then the greatest row)."""
    others = [c for c in df.columns if c not in keys and c != order_by]
    best = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in others], F.col(f"_best.{order_by}").alias(order_by)
    ).select(*df.columns)


def _exists(df: DataFrame, path: str) -> bool:
    jvm = df.sparkSession.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert(updates: DataFrame, table: str, keys: list[str], order_by: str, bucket_by: str | None = None,
           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``updates`` into the bucketed table at ``table`` and return the current table."""
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(bucket_by or keys[0])), F.lit(buckets)).cast("int")
    staged = updates.withColumn(BUCKET, bucket)
    if _exists(updates, table):
        staged = materialize(staged)
        # At most ``buckets`` values.
        touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        current = spark.read.parquet(table).where(F.col(BUCKET).isin(touched))
        combined = current.select(*staged.columns).unionByName(staged)
        # Materialized so the write below never reads the files it replaces.
        merged = materialize(latest_per_key(combined, keys + [BUCKET], order_by).hint("rebalance", BUCKET))
    else:
        merged = latest_per_key(staged, keys + [BUCKET], order_by).hint("rebalance", BUCKET)
    # Rebalanced by bucket, so each bucket is written by few tasks; adaptive execution
    # splits a bucket that holds a large share of the rows.
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table)
    )
    return spark.read.parquet(table).drop(BUCKET)
