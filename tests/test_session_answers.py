"""Answers from the files of one's own session, against a plain search per question."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocalyst.operators.inference import CallableBackend
from vocalyst.plans import chat, retrieval, uploads
from vocalyst.sources.tables import read_table

DAY = datetime(2025, 1, 1)


def test_three_states_of_a_session(spark):
    header = "Kunde;Ordner / Modul;Original-Wortlaut (Freitext)\n"
    files = [  # made-up uploads: session 1 uploads twice, session 2 later than it asks
        (1, 1, DAY, header + "Aheim;Karten;druck der karten hängt\nBdorf;Portal;anmeldung langsam\n"),
        (2, 1, DAY + timedelta(days=5), header + "Cstadt;Karten;druck der karten hängt oft\n"),
        (3, 2, DAY + timedelta(days=5), header + "Geheim;Karten;druck der karten hängt\n"), (4, 4, DAY, "")]
    table = spark.createDataFrame([(u, c, t, bytearray(x.encode())) for u, c, t, x in files],
                                  "upload_id long, conv_id long, uploaded_at timestamp, content binary")
    same = "Kunde/Modul: Aheim Karten | Feedback: druck der karten hängt"
    asked = [(10, 1, same, DAY), (11, 1, same, DAY + timedelta(days=6)), (12, 1, "ganz etwas anderes zum wetter", DAY),
             (13, 2, same, DAY + timedelta(days=1)), (14, 3, same, DAY), (15, 4, "", DAY)]
    questions = spark.createDataFrame(asked, "query_id long, conv_id long, text string, asked_at timestamp")
    turns = spark.createDataFrame(
        [(1, 0, "user", "frühere frage", DAY - timedelta(days=1)), (1, 1, "user", "spätere frage", DAY + timedelta(days=2))],
        "conv_id long, turn long, role string, text string, sent_at timestamp")

    def factory():  # echoes its prompt, and fails on refused questions
        def model(prompts):
            assert not any("wetter" in p for p in prompts)
            return prompts
        return model

    got = {r.query_id: r for r in uploads.session_answers(questions, table, turns, CallableBackend(factory)).collect()}
    assert {i: (r.status, r.n_documents) for i, r in got.items()} == {
        10: ("answered", 2), 11: ("answered", 3), 12: ("refused", 2), 13: ("no_index", 0), 14: ("no_index", 0), 15: ("no_index", 0)}
    assert got[10].prompt.startswith(f"{same}\n\n\n{retrieval.CONTEXT_HEADER}\n[Fundstelle 1 - Zeile 0]: {same}\n")
    assert "Cstadt" in got[11].prompt and "Cstadt" not in got[10].prompt
    assert got[12].prompt is None and got[12].answer is None
    assert got[13].prompt == f"{same}\n\n\n(HINWEIS: Index-Button wurde noch nicht geklickt).\n"
    assert "frühere frage" in got[10].answer and "spätere frage" not in got[10].answer and "spätere frage" in got[11].answer
    assert not any("Geheim" in (r.answer or "") for r in got.values())
    assert all((r.answer is None) == (r.status == "refused") for r in got.values())


def test_questions_before_any_document_are_answered_with_a_notice(spark):
    questions = spark.createDataFrame([(1, 1, "was fehlt?", [1.0, 0.0])], "query_id long, conv_id long, text string, embedding array<float>")
    none = spark.createDataFrame([], "row_id long, content string, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    asked = chat.qa_answers(questions, none, turns, CallableBackend(lambda: lambda prompts: prompts)).first()
    assert not asked.refused and chat.NO_INDEX_NOTICE in asked.answer


def test_stored_uploads(spark, data_root):
    tables = str(data_root / "sf0.01")
    got = uploads.uploaded_feedback_qa(spark, tables).collect()
    assert len(got) == read_table(spark, tables, "chat_questions").count()
    docs = uploads.uploaded_feedback_documents(spark, tables).join(read_table(spark, tables, "feedback_uploads").select("upload_id", "uploaded_at"), "upload_id")
    counts = {r.query_id: r.n for r in read_table(spark, tables, "chat_questions").join(docs, "conv_id")
              .where("uploaded_at <= asked_at").groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(r.n_documents == counts.get(r.query_id, 0) for r in got)
    assert all((r.status == "no_index") == (r.n_documents == 0) and (r.answer is None) == (r.status == "refused") for r in got)
    print({s: sum(r.status == s for r in got) for s in ("answered", "refused", "no_index")})
