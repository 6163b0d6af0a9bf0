"""Operators checked against brute force on rows built here, across partition counts and block sizes."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from vocalyst.operators.components import connected_components
from vocalyst.operators.inference import CallableBackend, call_model
from vocalyst.operators.ordinal import with_ordinal
from vocalyst.operators.tree_reduce import tree_reduce
from vocalyst.operators.upsert import upsert


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-50, 50), min_size=0, max_size=60, unique=True), parts=st.integers(1, 16))
def test_ordinal_is_gap_free_and_ordered(spark, keys, parts):
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(3)
    rows = with_ordinal(df, ["k"], name="i", start=1, num_partitions=parts).collect()
    got = sorted((r.i, r.k) for r in rows)
    assert got == list(enumerate(sorted(keys), start=1))


def _vectors(rng, n, dim=8):
    v = rng.normal(size=(n, dim))
    v[: n // 4] = v[0] + rng.normal(scale=0.05, size=(n // 4, dim))  # a tight cluster
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return v


def _brute_hits(q, d, qids, dids, k, thr, metric):
    out = {}
    for i, qv in enumerate(q):
        scored = []
        for j, dv in enumerate(d):
            if metric == "cosine":
                den = np.linalg.norm(qv) * np.linalg.norm(dv)
                r = float("nan") if den == 0 else float(qv @ dv / den)
            else:
                r = 1 - float(((qv - dv) ** 2).sum()) / math.sqrt(2)
            r = round(r, 6)
            if r >= thr:
                scored.append((-r, int(dids[j])))
        scored.sort()
        for rank, (neg, rid) in enumerate(scored[:k], start=1):
            out[(int(qids[i]), rid)] = (rank, -neg)
    return out


def _components_brute(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_connected_components_chain_and_stars(spark):
    edges = [(i, i + 1) for i in range(20, 39)] + [(0, 5), (5, 9), (9, 3), (50, 51), (7, 7)]
    n = 60
    nodes = spark.createDataFrame([(i,) for i in range(n)], "row_id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.row_id: (r.group_id, r.group_size) for r in connected_components(nodes, e).collect()}
    assert got == _components_brute(n, edges)


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch_dir):
    table = str(scratch_dir / "lines")
    first = spark.createDataFrame([("a", 1, "x", 1), ("a", 2, "y", 1)], "f string, r long, v string, t long")
    upsert(first, table, ["f", "r"], "t")
    second = spark.createDataFrame([("a", 2, "z", 2), ("a", 3, "w", 2), ("a", 3, "w", 2)],
                                   "f string, r long, v string, t long")
    once = sorted(tuple(r) for r in upsert(second, table, ["f", "r"], "t").select("f", "r", "v", "t").collect())
    twice = sorted(tuple(r) for r in upsert(second, table, ["f", "r"], "t").select("f", "r", "v", "t").collect())
    assert once == twice == [("a", 1, "x", 1), ("a", 2, "z", 2), ("a", 3, "w", 2)]


def test_upsert_rewrites_only_touched_buckets(spark, scratch_dir):
    from pathlib import Path

    table = str(scratch_dir / "lines")
    files = [(f"file{i}", r, f"v{i}", 1) for i in range(20) for r in range(3)]
    upsert(spark.createDataFrame(files, "f string, r long, v string, t long"), table, ["f", "r"], "t", buckets=8)
    before = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    reload = spark.createDataFrame([("file3", 0, "new", 2), ("file3", 9, "added", 2)], "f string, r long, v string, t long")
    result = {(r.f, r.r): r.v for r in upsert(reload, table, ["f", "r"], "t", buckets=8).collect()}
    after = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    assert len(result) == 61 and result[("file3", 0)] == "new" and result[("file3", 9)] == "added"
    assert result[("file4", 1)] == "v4"
    kept = [p for p in before if p in after and before[p] == after[p]]
    touched_dirs = {p.parent for p in after if p not in before}
    assert len(touched_dirs) == 1 and kept and all(p.parent not in touched_dirs for p in kept)


def test_tree_reduce_runs_several_levels(spark):
    nodes = spark.createDataFrame([(i, 1) for i in range(30)], "node long, n long")
    root, levels = tree_reduce(nodes, 30, lambda df: df.groupBy("node").agg(F.sum("n").alias("n")), fan_in=3)
    assert levels == 4 and [tuple(r) for r in root.collect()] == [(0, 30)]


def test_callable_backend_isolates_failures(spark):
    # Defined here so the workers receive it by value.
    def _flaky_factory():
        def model(prompts):
            """A made-up model: fails on prompts containing 'boom', echoes the rest in upper case."""
            if any("boom" in p for p in prompts):
                raise RuntimeError("model unavailable")
            return [p.upper() for p in prompts]

        return model

    df = spark.createDataFrame([(i, "boom" if i == 3 else f"t{i}") for i in range(10)], "id long, text string")
    backend = CallableBackend(factory=_flaky_factory, batch_size=1)
    out = {r.id: (r.reply, r.error) for r in call_model(df, F.col("text"), ["id"], backend, F.lit(None)).collect()}
    assert len(out) == 10
    assert out[3][0] is None and "model unavailable" in out[3][1]
    assert out[4] == ("T4", None)


def test_split_failures_and_table_picker(spark, data_root):
    from vocalyst.operators.inference import split_failures
    from vocalyst.plans.dashboard import feedback_table

    replies = spark.createDataFrame([(1, "ok", None), (2, None, "timeout")], "id long, reply string, error string")
    ok, failed = split_failures(replies)
    assert [r.id for r in ok.collect()] == [1] and [r.id for r in failed.collect()] == [2]
    table, dimension = feedback_table(spark, str(data_root / "sf0.001"), "tickets")
    assert dimension == "module" and "module" in table.columns


def test_ordinal_with_default_shuffle_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), F.lit("x").alias("v"))
        rows = with_ordinal(df.repartition(13), [F.col("k").desc()], name="i", start=0).collect()
        assert sorted((r.i, r.k) for r in rows) == [(i, 4999 - i) for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
