"""The stored vector index: refreshed in place, it answers like a plain search over the same vectors."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from vocalyst.operators import vector_index
from vocalyst.plans import retrieval
from vocalyst.sources.tables import read_table


def hits(df) -> dict:
    return {(r.query_id, r["rank"]): (r.row_id, r.relevance) for r in df.collect()}


def files(path: str) -> dict[str, set[str]]:
    return {d.name: {f.name for f in d.glob("part-*")} for d in Path(path, "vectors").glob("cluster=*")}


def test_an_emptied_index_finds_nothing(spark, scratch_dir):
    path = str(scratch_dir / "index")
    rows = [(i, f"t{i}", v) for i, v in enumerate([[1.0, 0.0], [0.0, 1.0], [0.6, 0.8]])]
    vectors = spark.createDataFrame(rows, "row_id long, content string, embedding array<float>")
    vector_index.create_index(vectors, path, clusters=2)
    assert vector_index.refresh_index(vectors.limit(0), path, retrieval.hashing_embedder) == 2
    queries = vectors.select(F.col("row_id").alias("query_id"), "embedding")
    assert vector_index.search_index(queries, path).count() == 0


def test_documents_take_over_stored_vectors(spark, data_root):
    tables = str(data_root / "sf0.01")
    stored: dict = {}
    for r in sorted(read_table(spark, tables, "feedback_vectors").collect(), key=lambda r: r.row_id):
        stored.setdefault(r.content, (r.row_id, r.embedding))
    docs = {r.row_id: r.content for r in retrieval.feedback_documents(spark, tables).collect()}
    got = retrieval.feedback_index_refresh(spark, tables).collect()
    assert {r.row_id: r.content for r in got} == docs and len(got) == len(docs)
    new: dict = {}
    for r in got:
        row_id, vector = stored.get(r.content, (None, None))
        assert r.stored_row_id == row_id
        if row_id is None:
            assert len(r.embedding) == 64 and np.isclose(np.linalg.norm(r.embedding), 1, atol=1e-6)
            vector = new.setdefault(r.content, r.embedding)
        assert r.embedding == vector
    assert new and any(r.stored_row_id is not None for r in got)
