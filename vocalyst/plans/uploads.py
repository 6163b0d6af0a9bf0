"""CSV files that users upload in a chat session: numbered searchable documents, and answers from them."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.operators.inference import Backend, OfflineBackend, call_model
from vocalyst.operators.similarity import search_within_groups
from vocalyst.plans.chat import NO_INDEX_ANSWER, best_quote, distinct_turns, model_input, without_index
from vocalyst.plans.retrieval import prompts, shared_word_embedder
from vocalyst.plans.survey import BACKLOG_HEADERS
from vocalyst.plans.tickets import EXTRACT_HEADERS
from vocalyst.session import materialize, ship_package, spread
from vocalyst.sources.tables import read_table

CUSTOMER, MODULE, TEXT = BACKLOG_HEADERS["customer"], EXTRACT_HEADERS["module"], BACKLOG_HEADERS["text"]


def csv_records(content: bytes) -> Iterator[dict[str, str]]:
    """Data lines of one ``;`` file by header; blank and over-long lines are skipped, missing fields read as ''."""
    csv.field_size_limit(1 << 31)
    text = content.decode("utf-8-sig", errors="replace")
    lines = (r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if len(r) > 1 or "".join(r).strip())
    header = next(lines, [])
    for fields in lines:
        if len(fields) <= len(header):
            values = fields + [""] * (len(header) - len(fields))
            yield dict(zip(reversed(header), reversed(values)))  # of equal headers the first one counts


def uploaded_documents(uploads: DataFrame) -> DataFrame:
    """``conv_id, row_id, upload_id, content``: every data line of every file, numbered from 0 per session.

    Files follow each other by ``upload_id``. A session none of whose files has the text
    column shows each line whole, as JSON. Files are parsed one by one inside tasks; only
    their line counts are added up per session.
    """
    ship_package(uploads.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for conv_id, upload_id, content in zip(batch["conv_id"], batch["upload_id"], batch["content"]):
                rows = [(r.get(CUSTOMER, ""), r.get(MODULE, ""), r.get(TEXT), json.dumps(r, ensure_ascii=False))
                        for r in csv_records(bytes(content or b""))]
                out = pd.DataFrame(rows, columns=["customer", "module", "text", "line"])
                out.loc[out["text"].notna(), "line"] = None
                yield out.assign(conv_id=conv_id, upload_id=upload_id, at=range(len(out)))

    lines = materialize(spread(uploads.select("conv_id", "upload_id", "content")).mapInPandas(
        parse, "customer string, module string, text string, line string, conv_id long, upload_id long, at long"))
    files = lines.groupBy("conv_id", "upload_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("text").alias("n_text"))
    session = Window.partitionBy("conv_id")
    before = session.orderBy("upload_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("conv_id", "upload_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                          (F.sum("n_text").over(session) > 0).alias("has_text"))
    text = F.when(F.col("has_text"), F.coalesce("text", F.lit(""))).otherwise(F.col("line"))
    return lines.join(placed, ["conv_id", "upload_id"]).select(
        "conv_id", (F.col("earlier") + F.col("at")).alias("row_id"), "upload_id",
        F.concat(F.lit("Kunde/Modul: "), "customer", F.lit(" "), "module", F.lit(" | Feedback: "), text).alias("content"))


def session_answers(questions: DataFrame, uploads: DataFrame, turns: DataFrame, backend: Backend = OfflineBackend(),
                    embed=None) -> DataFrame:
    """Answers to ``questions`` (``query_id, conv_id, text, asked_at``) from the files of their own session.

    A question searches only what its session had uploaded when it was asked. ``status`` is ``answered``,
    ``refused`` if nothing is relevant enough (no model is called, and there is neither prompt nor answer), or
    ``no_index`` if there is nothing to search yet: the model then answers with a notice in the prompt. It is
    given the turns of the session sent before the question. ``embed(df, column)`` adds ``embedding``; by default
    it is made of the words that questions and documents share.
    """
    docs = materialize(uploaded_documents(uploads))
    embed = embed or shared_word_embedder(questions.select("text"), docs.select("content"))
    times = uploads.select("upload_id", F.unix_micros("uploaded_at").alias("at"))
    hits, seen = search_within_groups(
        embed(questions.select(F.col("conv_id").alias("group"), "query_id", F.unix_micros("asked_at").alias("at"), "text"), "text")
        .select("group", "query_id", "at", "embedding"),
        embed(docs.join(times, "upload_id").withColumnRenamed("conv_id", "group"), "content")
        .select("group", "row_id", "at", "embedding"))
    hits = hits.join(questions.select("query_id", "conv_id"), "query_id")
    best = hits.where("rank = 1").join(docs, ["conv_id", "row_id"]).select(
        "query_id", best_quote(F.col("row_id"), F.col("content")).alias("quote"))
    counted = questions.select("query_id", "conv_id", "text", "asked_at").join(seen, "query_id", "left").join(
        prompts(questions, hits, docs, ("conv_id", "row_id")), "query_id", "left").join(best, "query_id", "left")
    status = F.when(F.col("n_documents").isNull(), "no_index").when(F.col("prompt").isNull(), "refused").otherwise("answered")
    asked = materialize(counted.select(
        "query_id", "conv_id", "asked_at", F.coalesce("n_documents", F.lit(0)).alias("n_documents"), status.alias("status"),
        F.when(F.col("n_documents").isNull(), without_index(F.col("text"))).otherwise(F.col("prompt")).alias("prompt"),
        F.coalesce("quote", F.lit(NO_INDEX_ANSWER)).alias("quote")))
    told = distinct_turns(turns).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "sent_at"))).alias("messages"))
    earlier = F.expr("filter(messages, m -> m.sent_at <= asked_at)")
    replies = call_model(asked.where("status != 'refused'").join(told, "conv_id", "left"),
                         model_input(earlier, F.col("prompt")), ["query_id"], backend, F.col("quote"))
    return asked.join(replies, "query_id", "left").select(
        "query_id", "conv_id", "n_documents", "status", "prompt", F.col("reply").alias("answer"), "error")


def uploaded_feedback_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all uploaded feedback files as searchable documents, per chat session."""
    return uploaded_documents(read_table(spark, tables_dir, "feedback_uploads"))


def uploaded_feedback_qa(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Answers to the chat questions from the CSV files that their own session had uploaded by then."""
    questions, uploads, turns = (read_table(spark, tables_dir, t) for t in ("chat_questions", "feedback_uploads", "chat_turns"))
    return session_answers(questions, uploads, turns, backend).drop("error")
