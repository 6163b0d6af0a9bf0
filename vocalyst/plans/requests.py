"""Model requests that still need a successful call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.plans import survey, tickets
from vocalyst.sources.tables import read_table


def pending(candidates: DataFrame, replies: DataFrame) -> DataFrame:
    """Candidates (``task, request_key, text``) without any successful reply, with their failed calls so far."""
    calls = replies.groupBy("task", "request_key").agg(F.count(F.lit(1)).alias("n_calls"), F.count("reply").alias("n_ok"))
    return candidates.join(calls, ["task", "request_key"], "left").where(F.coalesce("n_ok", F.lit(0)) == 0).select(
        "task", "request_key", "text", F.coalesce("n_calls", F.lit(0)).alias("n_failed"))


def pending_model_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey answers and tickets the next model run must send, so that no successful call is paid for twice."""
    answers = survey.model_input(survey.parsed_lines(read_table(spark, tables_dir, "survey_rows")))
    pages = tickets.ticket_model_input(spark, tables_dir)
    candidates = answers.select(F.lit(survey.SURVEY_TASK).alias("task"), "request_key", "text").unionByName(
        pages.select(F.lit(tickets.TICKET_TASK).alias("task"), F.col("path").alias("request_key"), "text"))
    return pending(candidates, read_table(spark, tables_dir, "model_replies"))
