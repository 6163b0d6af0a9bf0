"""Peer comparison, name removal and promoter scores against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vocalyst.functions.sales import customer_type, parse_decimal_comma
from vocalyst.functions.text import scrub_pii
from vocalyst.plans import accounts, retrieval, sharing, survey
from vocalyst.sources.tables import read_table


def test_gaps_of_each_account(spark, data_root):
    tables = str(data_root / "sf0.001")
    lines = read_table(spark, tables, "contract_lines").where("artikelgruppe is not null").select(
        "kundennr", "artikelgruppe", F.when(F.col("kunde").isNotNull(), customer_type("kunde")).alias("label"),
        parse_decimal_comma("gesamt").alias("revenue")).collect()
    labels, bought = defaultdict(Counter), defaultdict(lambda: defaultdict(int))
    for r in lines:
        labels[r.kundennr][r.label] += 1
        bought[r.kundennr][r.artikelgruppe] += r.revenue
    types = {}
    for customer, found in labels.items():
        found.pop(None, None)
        types[customer] = min(found, key=lambda t: (-found[t], t)) if found else "Behörde/Orga (ohne Kürzel)"
    want = {}
    for customer, own in types.items():
        peers = [c for c, t in types.items() if t == own]
        having = defaultdict(list)
        for p in peers:
            for article, revenue in bought[p].items():
                having[article].append(revenue)
        gaps = sorted((-len(v) / len(peers), a, float(sum(v) / len(v))) for a, v in having.items() if a not in bought[customer])
        want |= {(customer, a): (own, -share, pytest.approx(mean), i) for i, (share, a, mean) in enumerate(gaps, 1)}
    got = accounts.account_cross_sell_gaps(spark, tables).collect()
    assert {(r.kundennr, r.article): (r.customer_type, r.peer_share, r.peer_revenue, r["rank"]) for r in got} == want and want


def test_names_are_replaced_from_left_to_right():
    names = ["stadt a", "stadt a-dorf", "dorf", "a.b (c)", "ß"]
    assert sharing.replace_names("Stadt A-Dorf, STADT A und Dorfer, xDorf _dorf_ A.B (C) ß", names) == (
        "[KUNDE ENTFERNT], [KUNDE ENTFERNT] und Dorfer, xDorf _[KUNDE ENTFERNT]_ [KUNDE ENTFERNT] [KUNDE ENTFERNT]", 5)
    assert sharing.replace_names("İ Dorf İ", ["dorf"]) == ("İ [KUNDE ENTFERNT] İ", 1)


def test_documents_hold_no_known_name(spark, data_root):
    tables = str(data_root / "sf0.001")
    names = {r[0].strip().lower() for t, c in (("contract_lines", "kunde"), ("backlog_items", "customer"))
             for r in read_table(spark, tables, t).select(c).collect() if r[0] is not None and r[0].strip()}
    pattern = re.compile("|".join(rf"(?<![^\W_]){re.escape(n)}(?![^\W_])" for n in sorted(names, key=len, reverse=True)), re.I)
    docs = retrieval.feedback_documents(spark, tables).select("row_id", scrub_pii("content")).collect()
    want = {i: pattern.subn(sharing.NAME_PLACEHOLDER, text) for i, text in docs}
    got = {r.row_id: (r.content, r.n_names) for r in sharing.shareable_feedback_documents(spark, tables).collect()}
    assert got == want and sum(n for _, n in got.values()) > 0


def test_texts_and_names_are_not_sent_whole_to_every_task(spark):
    documents = spark.createDataFrame([(1, "Stadt Au fragt"), (2, "nichts")], "row_id long, content string")
    shared = sharing.without_names(documents, spark.createDataFrame([("Stadt Au",)], "name string"))
    assert "BroadcastHashJoin" not in shared._jdf.queryExecution().toString()
    assert sorted(tuple(r) for r in shared.collect()) == [(1, "[KUNDE ENTFERNT] fragt", 1), (2, "nichts", 0)]


def test_promoter_scores(spark, data_root):
    tables = str(data_root / "sf0.01")
    category = {(r.source_file, r.line_no): r.category for r in survey.survey_backlog(spark, tables).collect()}
    scores = {(r.source_file, r.line_no): r.fields[2].strip() for r in read_table(spark, tables, "survey_rows").collect()
              if r.form == "B" and r.line_no >= 2 and len(r.fields) > 2}
    groups = defaultdict(list)
    for key, score in scores.items():
        if score in {str(i) for i in range(11)}:
            groups[category.get(key)].append(int(score))
    want = {c: (len(s), sum(x >= 9 for x in s), sum(x <= 6 for x in s)) for c, s in groups.items()}
    got = survey.nps_by_category(spark, tables).collect()
    assert {r.category: (r.n_answers, r.n_promoters, r.n_detractors) for r in got} == want and None in want
    assert all(r.nps == pytest.approx(100 * (r.n_promoters - r.n_detractors) / r.n_answers) for r in got)
