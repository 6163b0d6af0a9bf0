"""Uploaded files, open model requests and quoted report answers against plain versions."""

from __future__ import annotations

import re

import pytest

from vocalyst.plans import chat, requests, retrieval, survey, tickets, uploads
from vocalyst.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_uploaded_lines_are_numbered_per_session(spark):
    files = [  # files made up for this test
        (2, 7, "Ordner / Modul;Original-Wortlaut (Freitext)\nKarten;\"a;\n\"\"b\"\"\"\n\nx;y;z\nPortal\n"),
        (1, 7, "\ufeffKunde;Bemerkung\r\nAheim;gut\r\n"),
        (3, 8, "Kunde;Bemerkung\nAheim;gut\n"), (4, 9, ""), (5, 9, "Kunde\n"),
    ]
    df = spark.createDataFrame([(u, c, t.encode()) for u, c, t in files], "upload_id long, conv_id long, content binary")
    got = {(r.conv_id, r.row_id): r.content for r in uploads.uploaded_documents(df).collect()}
    assert got.pop((8, 0)).startswith("Kunde/Modul: Aheim  | Feedback: {")
    assert got == {
        (7, 0): "Kunde/Modul: Aheim  | Feedback: ",
        (7, 1): 'Kunde/Modul:  Karten | Feedback: a;\n"b"',
        (7, 2): "Kunde/Modul:  Portal | Feedback: ",
    }


def test_uploaded_headers_are_known_to_the_document_builder(spark):
    table = spark.createDataFrame([("Aheim", "x")], "`Kunde` string, `Original-Wortlaut (Freitext)` string")
    assert [r.content for r in retrieval.documents(table).collect()] == ["Kunde/Modul: Aheim  | Feedback: x"]


def test_pending_requests_have_no_successful_call(spark, tables):
    replies = read_table(spark, tables, "model_replies").collect()
    done = {(r.task, r.request_key) for r in replies if r.reply is not None}
    wanted = {("survey", r.request_key) for r in survey.survey_model_input(spark, tables).collect()}
    wanted |= {("ticket", r.path) for r in tickets.ticket_model_input(spark, tables).collect()}
    got = requests.pending_model_requests(spark, tables).collect()
    assert {(r.task, r.request_key) for r in got} == wanted - done
    for r in got:
        assert r.n_failed == sum((x.task, x.request_key) == (r.task, r.request_key) for x in replies)


def test_quoted_answers_share_most_words(spark, tables):
    def words(text):
        return set(re.findall(r"[^\W_]+", text.lower()))

    reports = {r.report_id: r.markdown.split("\n") for r in read_table(spark, tables, "reports").collect()}
    turns = {(t.conv_id, t.turn): t for t in read_table(spark, tables, "chat_turns").collect()
             if t.role == "user" and t.report_id is not None}
    got = {(r.conv_id, r.turn): (r.answer, r.n_shared) for r in chat.report_chat_answers_offline(spark, tables).collect()}
    assert set(got) == set(turns)
    for key, turn in turns.items():
        lines = reports.get(turn.report_id)
        best = max(lines, key=lambda x: len(words(x) & words(turn.text))) if lines else None
        shared = len(words(best) & words(turn.text)) if lines else 0
        assert got[key] == (best if shared else None if lines else chat.NO_REPORT, shared)


def test_inventory_counts_follow_the_ticket_jobs(spark, tables):
    total = tickets.ticket_inventory(spark, tables).groupBy().sum().first()
    assert total["sum(n_files)"] == read_table(spark, tables, "ticket_files").count()
    assert total["sum(n_model_input)"] == tickets.ticket_model_input(spark, tables).count()
    assert total["sum(n_extracts)"] == tickets.ticket_problem_extracts(spark, tables).count()


def test_a_page_is_parsed_once(spark, tables):
    plan = tickets.ticket_model_input(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_approximate_groups_stay_inside_exact_ones(spark, tables):
    exact = {r.row_id: r.group_id for r in retrieval.similar_feedback_groups(spark, tables).collect()}
    got = {r.row_id: r.group_id for r in retrieval.similar_feedback_groups_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(exact[r] == exact[g] for r, g in got.items())
    assert sum(got[r] == exact[r] for r in exact) >= 0.95 * len(exact)
