"""Jobs whose output has no exact SQL: brute-force checks, round trips and invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vocalyst.plans import chat, epics, retrieval
from vocalyst.functions.html import page_text
from vocalyst.operators.inference import CallableBackend, call_model
from vocalyst.sources import workbook
from vocalyst.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_topics_are_nearest_centres(spark, tables):
    vectors = read_table(spark, tables, "feedback_vectors")
    model = retrieval.topic_model(vectors, k=6)
    centres = np.vstack(model.clusterCenters())
    got = retrieval.topics(vectors, model=model).join(vectors, "row_id").collect()
    assert len(got) == vectors.count()
    sizes = {}
    for r in got:
        v = np.asarray(r.embedding, dtype=np.float64)
        d = ((centres - v) ** 2).sum(1)
        assert d[r.topic] <= d.min() + 1e-9
        sizes[r.topic] = sizes.get(r.topic, 0) + 1
    assert all(r.topic_size == sizes[r.topic] for r in got)


def test_embedding_index_round_trip(spark, tables):
    index = retrieval.embed_feedback(spark, tables)
    docs = retrieval.feedback_documents(spark, tables)
    assert index.count() == docs.count()
    rows = index.collect()
    norms = [np.linalg.norm(r.embedding) for r in rows]
    assert all(abs(n - 1) < 1e-5 or n == 0 for n in norms)
    again = retrieval.hashing_embedder(docs, "content").select("row_id", "embedding").collect()
    assert {r.row_id: list(r.embedding) for r in again} == {r.row_id: list(r.embedding) for r in rows}


def test_qa_answers_refuse_without_hits_and_cite_the_best(spark, tables):
    answers = {r.query_id: r for r in chat.feedback_qa_answers(spark, tables).collect()}
    hits = retrieval.similarity_search(spark, tables).collect()
    best = {r.query_id: r.row_id for r in hits if r.rank == 1}
    counts = {}
    for r in hits:
        counts[r.query_id] = counts.get(r.query_id, 0) + 1
    questions = read_table(spark, tables, "chat_questions").count()
    assert len(answers) == questions
    for qid, a in answers.items():
        if qid in best:
            assert not a.refused and a.n_hits == counts[qid] and f"(Zeile {best[qid]})" in a.answer
        else:
            assert a.refused and a.answer == chat.REFUSAL and a.n_hits == 0


def test_report_chat_answers_come_from_the_report(spark, tables):
    turns = read_table(spark, tables, "chat_turns")
    reports = {r.report_id: r.markdown for r in read_table(spark, tables, "reports").collect()}
    answers = chat.report_chat_answers(spark, tables).collect()
    users = turns.where(F.col("report_id").isNotNull() & (F.col("role") == "user")).select("conv_id", "turn").distinct()
    assert len(answers) == users.count()
    for a in answers:
        assert a.answer == chat.NO_REPORT_MATCH or a.answer in reports[a.report_id].split("\n")


def test_epics_have_the_true_counts_for_any_fan_in(spark, tables):
    extracts = read_table(spark, tables, "ticket_extracts")
    themes = extracts.select(F.regexp_extract("text", epics.THEME, 1).alias("theme")).where("theme <> ''")
    counts = themes.groupBy("theme").count().orderBy(F.col("count").desc(), "theme").limit(5)
    want = {r.theme: r["count"] for r in counts.collect()}
    for fan_in in (8, 50):
        root, _ = epics.epic_tree(extracts, fan_in=fan_in)
        assert {r.theme: r.mentions for r in root.collect()} == want


def test_one_bad_prompt_fails_alone(spark):
    def factory():
        def model(prompts):
            if any("bad" in p for p in prompts):
                raise ValueError("refused")
            return [p.upper() for p in prompts]

        return model

    prompts = spark.createDataFrame([(i, "bad" if i == 7 else "fine") for i in range(20)], "k int, p string").coalesce(1)
    rows = call_model(prompts, F.col("p"), ["k"], CallableBackend(factory), F.lit(None)).collect()
    assert [r.k for r in rows if r.reply is None] == [7]
    assert [r.k for r in rows if r.error is not None] == [7]


def test_page_text_keeps_stray_brackets_and_templates():
    assert page_text("<p> a<3 und  x  <  y </p><template>t</template>") == "a<3 und  x  <  y t"


def test_workbook_rows(spark, tables):
    rows = workbook.contract_workbook_scan(spark, tables).collect()
    paths = {r.path for r in read_table(spark, tables, "contract_workbooks").select("path").collect()}
    assert {r.path for r in rows} <= paths
    read = [r for r in rows if r.error is None]
    assert read and all(r.source_row > 1 and r.cells for r in read if any((r.cells or {}).values()))


def test_epic_report_through_a_model_calls_each_node_once(spark, tables):
    from vocalyst.operators.inference import CallableBackend

    extracts = read_table(spark, tables, "ticket_extracts")
    calls = spark.sparkContext.accumulator(0)

    def factory():
        def model(prompts):
            """A made-up summariser: reports how many lines it was given."""
            calls.add(len(prompts))
            return [f"- [Zeilen] - {p.count(chr(10))}" for p in prompts]

        return model

    markdown, levels = epics.build_epic_report(extracts, CallableBackend(factory=factory), fan_in=4)
    rows = markdown.collect()
    n_batches = epics.totals(extracts).first().n_batches
    nodes, n = 0, n_batches
    while n > 1:
        n = -(-n // 4)
        nodes += n
    assert len(rows) == 1 and rows[0].markdown.startswith("- [Zeilen]")
    assert levels == 2 and calls.value == n_batches + nodes


def test_answers_from_uploaded_tables(spark, scratch_dir):
    from vocalyst.sources.csv import read_csv_lenient

    # A made-up upload and made-up questions.
    (scratch_dir / "a.csv").write_text(
        "customer;text\nAheim;Der Druckdialog hängt beim Speichern\nBeheim;Die Suche ist sehr langsam\n", encoding="utf-8"
    )
    upload = read_csv_lenient(spark, str(scratch_dir / "a.csv"))
    questions = spark.createDataFrame(
        [(1, 7, "Druckdialog hängt beim Speichern"), (2, 7, "Wetter morgen")], "query_id long, conv_id long, text string"
    )
    got = {r.query_id: r for r in chat.answers_from_tables([upload], questions).collect()}
    assert not got[1].refused and "(Zeile 0)" in got[1].answer and "Druckdialog" in got[1].answer
    assert got[2].refused and got[2].answer == chat.REFUSAL
