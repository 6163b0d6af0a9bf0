"""The theme report through a language model, with every call kept in a table.

Level 0 summarises batches of 50 texts. Each further level merges up to 50 replies of the level
below, until one call covers everything. A call is known by its level, the number of its
first text, and its input. Calls are stored as they are made: a failed one is left out of what
comes above it, and a later run repeats only the calls that failed or whose input has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.operators.inference import Backend, call_model
from vocalyst.plans.epics import BATCH_PROMPT, BATCH_SIZE, REPORT_FAN_IN, batches, totals
from vocalyst.session import materialize, work_dir
from vocalyst.sources.reports import store_reports
from vocalyst.sources.tables import read_table

CALL = "level bigint, first_row bigint, n_inputs bigint, input string"
CALL_KEY = ["level", "first_row", "input"]

# Instruction for merging the replies of the level below.
MERGE_PROMPT = (
    "Fasse die folgenden Themenlisten zu einer Rangliste mit fünf Einträgen zusammen; gleichbedeutende Themen "
    "zählen gemeinsam.\n\n"
)

# Opening of the final report; the model's reply follows on the next line.
REPORT_OPENING = ("Basierend auf der Analyse von ", " Tickets, sind hier die priorisierten Top 5 Problemfelder:\n")

#: Takes open calls (``level, first_row, n_inputs, input``) and returns them with ``reply`` and ``error``.
Model = Callable[[DataFrame], DataFrame]


def prompted(backend: Backend) -> Model:
    """A model that gets each call's input below the instruction of its level."""
    instruction = F.when(F.col("level") == 0, F.lit(BATCH_PROMPT)).otherwise(F.lit(MERGE_PROMPT))
    return lambda calls: call_model(calls, F.concat(instruction, F.col("input")), calls.columns, backend, F.lit(None))


def recorded(replies: DataFrame) -> Model:
    """A model that repeats the latest successful reply recorded for the same level and first text."""
    latest = replies.where("reply is not null").groupBy("level", "first_row").agg(
        F.max_by("reply", F.struct("replied_at", "reply_id")).alias("reply"))
    missing = F.when(F.col("reply").isNull(), F.lit("no recorded reply"))
    return lambda calls: calls.join(latest, ["level", "first_row"], "left").withColumn("error", missing)


def merged_inputs(replies: DataFrame, level: int, size: int) -> DataFrame:
    """The calls of ``level``, each over ``size`` texts, from the successful replies of the level below."""
    first = (F.floor((F.col("first_row") - 1) / size) * size + 1).cast("bigint")
    note = F.concat(F.lit("\n--- Batch "), F.col("first_row").cast("string"), F.lit(" ---\n"), F.col("reply"), F.lit("\n"))
    notes = replies.where("reply is not null").select(first.alias("block"), "first_row", note.alias("note"))
    grouped = notes.groupBy("block").agg(  # as many notes as the fan-in at most
        F.count(F.lit(1)).alias("n_inputs"), F.array_sort(F.collect_list(F.struct("first_row", "note"))).alias("notes"))
    return grouped.select(F.lit(level).cast("bigint").alias("level"), F.col("block").alias("first_row"), "n_inputs",
                          F.array_join("notes.note", "").alias("input"))


def answered_calls(calls: DataFrame, model: Model, store: str) -> DataFrame:
    """``calls`` with their ``reply``; those without a stored successful reply go through ``model`` first."""
    spark = calls.sparkSession
    schema = f"{CALL}, reply string, error string, called_at timestamp"
    spark.createDataFrame([], schema).write.mode("append").parquet(store)  # so that a first run finds a table
    known = spark.read.schema(schema).parquet(store).where("reply is not null")
    made = model(calls.join(known, CALL_KEY, "left_anti"))
    made.select(*calls.columns, "reply", "error", F.current_timestamp().alias("called_at")).write.mode("append").parquet(store)
    latest = spark.read.schema(schema).parquet(store).where("reply is not null").groupBy(*CALL_KEY).agg(
        F.max_by("reply", F.struct("called_at", "reply")).alias("reply"))
    return calls.join(latest, CALL_KEY, "left").select(*calls.columns, "reply")


def report_text(n_tickets: int, reply: Column) -> Column:
    return F.concat(F.lit(f"{n_tickets}".join(REPORT_OPENING)), reply)


def run_theme_calls(extracts: DataFrame, model: Model, store: str, fan_in: int = REPORT_FAN_IN) -> DataFrame:
    """Every call of the report: ``level, first_row, n_inputs, input, reply, report``.

    The calls are kept in the table at ``store``. ``report`` is set in the last call if that was answered.
    Without texts there are no calls.
    """
    counts = totals(extracts).first()
    last = 1
    while BATCH_SIZE * fan_in ** last < counts["n_analyzed"]:
        last += 1
    calls = batches(extracts).select(F.lit(0).cast("bigint").alias("level"), F.col("batch_start").alias("first_row"),
                                     F.col("n_texts").alias("n_inputs"), F.col("batch_text").alias("input"))
    found = None
    for level in range(last + 1):
        done = materialize(answered_calls(materialize(calls), model, store))
        found = done if found is None else found.unionByName(done)
        calls = merged_inputs(done, level + 1, BATCH_SIZE * fan_in ** (level + 1))
    final = (F.col("level") == last) & F.col("reply").isNotNull()
    return found.withColumn("report", F.when(final, report_text(counts["n_tickets"], F.col("reply"))))


def write_theme_report(extracts: DataFrame, model: Model, calls_path: str, reports_path: str) -> DataFrame:
    """Run the calls and store the report; if the last call fails, the previous report stays the latest."""
    calls = run_theme_calls(extracts, model, calls_path)
    report = calls.where("report is not null").select(F.col("report").alias("markdown"))
    if not report.isEmpty():
        store_reports(extracts.sparkSession, reports_path, "epics", report)
    return calls


def epic_report_callable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All calls of the theme report, answered from recorded replies, and the report in the last of them."""
    replies = read_table(spark, tables_dir, "summary_replies")
    return write_theme_report(read_table(spark, tables_dir, "ticket_extracts"), recorded(replies),
                              work_dir(spark, "theme-calls"), work_dir(spark, "report-store"))
