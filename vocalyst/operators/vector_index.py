"""A stored vector index that is kept in line with its documents instead of being built anew.

Below one folder lie

- ``centres``: the cluster centres, fitted once when the index is created;
- ``vectors``: one row per distinct content with its vector, cluster and distance to the centre, in one
  partition per cluster;
- ``documents``: which row numbers carry which content (versioned, since rows are renumbered freely).

A refresh embeds contents that are new, drops those that no document has, and rewrites only the
clusters these belong to. A search reads the stored clusters and fits nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.operators.similarity import (
    DEFAULT_K, DEFAULT_THRESHOLD, HIT_SCHEMA, _hits_kernel, assign_clusters, fit_centres, pairs_in_clusters,
    qualifying_distance, rank_hits,
)
from vocalyst.session import materialize, ship_package
from vocalyst.sources.versions import complete_versions, read_latest, write_version

VECTOR_ID = "xxhash64(content)"
VECTORS = "row_id long, content string, embedding array<float>, dist double, cluster int"


def _centres(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/centres").orderBy("cluster").collect()  # 1,024 at most
    return np.array([r.centre for r in rows])


def _vectors(spark: SparkSession, path: str) -> DataFrame:
    """The stored vectors; a cluster whose last content went keeps one row without a vector."""
    return spark.read.schema(VECTORS).parquet(f"{path}/vectors")


def _placed(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``vectors`` (``content, embedding``) in the layout of the stored ones."""
    rows = materialize(vectors.select(  # the embedder runs once
        F.expr(VECTOR_ID).alias("row_id"), "content", F.col("embedding").cast("array<float>").alias("embedding")))
    return rows.join(assign_clusters(rows.dropDuplicates(["row_id"]), centres), "row_id").select(
        "row_id", "content", "embedding", "dist", "cluster")


def _write(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", "cluster").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cluster").parquet(f"{path}/vectors"))


def create_index(vectors: DataFrame, path: str, clusters: int | None = None) -> None:
    """Store an index of known ``vectors`` (``row_id, content, embedding``) at ``path``, a new folder.

    Of equal contents the one with the smallest ``row_id`` gives the vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    known = materialize(vectors.groupBy("content").agg(F.min_by("embedding", "row_id").alias("embedding")))
    centres = fit_centres(known, clusters)
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "cluster int, centre array<double>").write.parquet(
        f"{path}/centres")
    _write(_placed(known, centres), path)
    write_version(vectors.select("row_id", "content"), f"{path}/documents", 0)


def refresh_index(documents: DataFrame, path: str, embed: Callable[[DataFrame, str], DataFrame]) -> int:
    """Bring the index at ``path`` in line with ``documents`` (``row_id, content``).

    ``embed(df, column)`` adds ``embedding`` and sees each new content once. Known contents keep their
    vector. Returns how many clusters were rewritten; a second refresh with equal documents rewrites none.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = materialize(documents.select("row_id", "content"))
    wanted, stored = documents.select("content").distinct(), _vectors(spark, path)
    known = stored.where("embedding is not null")
    new = materialize(_placed(embed(wanted.join(known, "content", "left_anti"), "content"), _centres(spark, path)))
    gone = known.join(wanted, "content", "left_anti")
    touched = [r[0] for r in new.select("cluster").union(gone.select("cluster")).distinct().collect()]  # 1,024 at most
    if touched:
        kept = known.where(F.col("cluster").isin(touched)).join(wanted, "content", "left_semi").select(*stored.columns)
        empty = spark.createDataFrame([(None, None, None, None, c) for c in touched], VECTORS)
        # Stored before the write, which replaces the files that are read here.
        _write(materialize(kept.unionByName(new).unionByName(empty)), path)
    versions = complete_versions(spark, f"{path}/documents")
    write_version(documents, f"{path}/documents", versions[-1] + 1)
    return len(touched)


def indexed_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the index with their vectors: ``row_id, content, embedding``."""
    known = _vectors(spark, path).where("embedding is not null").select("content", "embedding")
    return read_latest(spark, f"{path}/documents").join(known, "content").select("row_id", "content", "embedding")


def search_index(queries: DataFrame, path: str, k: int = DEFAULT_K, threshold: float = DEFAULT_THRESHOLD,
                 probes: int | None = None) -> DataFrame:
    """The best ``k`` documents per query (``query_id, embedding``), as :func:`~vocalyst.operators.similarity.search` finds them.

    Exact by default; with ``probes`` a query looks only into that many clusters.
    """
    spark = queries.sparkSession
    ship_package(spark)
    known = _vectors(spark, path).where("embedding is not null")
    stats = known.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("dist").alias("radius"))
    kernel = _hits_kernel(k, threshold, "euclidean", all_ties=True)
    found = pairs_in_clusters(queries.select("query_id", "embedding"), known.select("row_id", "cluster", "embedding"),
                              _centres(spark, path), stats, kernel, HIT_SCHEMA, qualifying_distance(threshold, "euclidean"),
                              probes=probes)
    # A content can stand in several documents; the best k of them belong to the best k contents and their ties.
    carriers = read_latest(spark, f"{path}/documents").select(F.col("row_id").alias("doc"), F.expr(VECTOR_ID).alias("row_id"))
    return rank_hits(found.join(carriers, "row_id").select("query_id", F.col("doc").alias("row_id"), "relevance"), k)
