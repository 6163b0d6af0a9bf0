"""Jobs without exact SQL: checked against brute force, stated error bounds or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocalyst.functions.sales import customer_type
from vocalyst.plans import dashboard, epics, retrieval
from vocalyst.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_approx_search_recall(spark, data_root):
    tables = str(data_root / "sf0.1")
    exact = {(r.query_id, r.row_id) for r in retrieval.similarity_search(spark, tables).collect()}
    approx = retrieval.approx_similarity_search(spark, tables).collect()
    got = {(r.query_id, r.row_id) for r in approx}
    assert all(r.relevance >= 0.42 for r in approx)
    assert len(exact & got) >= 0.9 * len(exact)
    assert max(collections_count(approx).values(), default=0) <= 12


def collections_count(rows):
    counts = {}
    for r in rows:
        counts[r.query_id] = counts.get(r.query_id, 0) + 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_similar_groups_match_brute_force(spark, data_root, folder):
    tables = str(data_root / folder)
    vecs = read_table(spark, tables, "feedback_vectors").orderBy("row_id").collect()
    ids = np.array([r.row_id for r in vecs])
    m = np.array([r.embedding for r in vecs], dtype=np.float32).astype(np.float64)
    sq = (m * m).sum(1)
    rel = np.round(1 - np.maximum(sq[:, None] + sq[None, :] - 2 * m @ m.T, 0) / math.sqrt(2), 6)
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j in zip(*np.nonzero(np.triu(rel >= 0.42, 1))):
        a, b = find(i), find(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    want = {int(x): (int(min(g)), len(g)) for g in groups.values() for x in g}
    got = {r.row_id: (r.group_id, r.group_size) for r in retrieval.similar_feedback_groups(spark, tables).collect()}
    assert got == want
    vectors = read_table(spark, tables, "feedback_vectors")
    pruned = retrieval.near_duplicate_groups(vectors, all_pairs_limit=0).collect()
    assert {r.row_id: (r.group_id, r.group_size) for r in pruned} == want


def test_category_classifier_accuracy(spark, tables):
    backlog = read_table(spark, tables, "backlog_items")
    predicted = epics.category_classifier(spark, tables)
    joined = predicted.join(backlog.select("row_no", "category"), "row_no")
    n = joined.count()
    right = joined.where(F.col("predicted") == F.col("category")).count()
    assert n == epics.labelled_rows(backlog).where(F.pmod("row_no", F.lit(5)) == 0).count()
    assert right >= 0.75 * n


def test_top_themes_rules(spark, tables):
    backlog = read_table(spark, tables, "backlog_items")
    counts = {r.category: r.n for r in backlog.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = dashboard.top_themes(spark, tables).collect()
    assert len(got) == min(5, len(counts))
    lowest = min(r.n_items for r in got)
    assert {t for t, n in counts.items() if n > lowest} <= {r.theme for r in got}
    texts = {}
    for r in backlog.where(F.col("text").isNotNull()).collect():
        texts.setdefault(r.category, set()).add(r.text)
    for r in got:
        assert r.n_items == counts[r.theme]
        assert len(set(r.quotes)) == len(r.quotes) == min(3, len(texts.get(r.theme, ())))
        assert set(r.quotes) <= texts.get(r.theme, set())
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))


def test_feedback_refresh_run_counts(spark, tables):
    row = epics.feedback_refresh_run(spark, tables).first()
    assert row.n_batches == math.ceil(row.n_extracts / 50)
    assert row.n_published == row.n_backlog > 0


def test_epic_report_opens_with_ticket_total(spark, tables):
    extracts = read_table(spark, tables, "ticket_extracts")
    report = epics.epic_report(spark, tables).first()
    assert report.kind == "epics"
    assert f"Analysiert wurden {extracts.count()} Tickets." in report.markdown
    assert report.markdown.count("\n## ") == 5


def test_approximate_groups_only_merge_true_groups(spark, data_root):
    tables = str(data_root / "sf0.1")
    vectors = read_table(spark, tables, "feedback_vectors")
    exact = {r.row_id: r.group_id for r in retrieval.similar_feedback_groups(spark, tables).collect()}
    approx = {r.row_id: r.group_id for r in retrieval.near_duplicate_groups(vectors, probes=8).collect()}
    assert set(approx) == set(exact)
    # An approximate group never spans two exact groups; most rows keep their exact group.
    spans = {}
    for row, g in approx.items():
        spans.setdefault(g, set()).add(exact[row])
    assert all(len(v) == 1 for v in spans.values())
    same = sum(1 for row in exact if approx[row] == exact[row])
    assert same >= 0.9 * len(exact)
