"""Data protection requests: one customer's rows out of every table that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vocalyst.functions.text import ustrip
from vocalyst.session import work_dir
from vocalyst.sources.tables import read_table, table_path

TABLES = ["backlog_items", "contract_lines", "survey_rows", "model_replies", "feedback_vectors"]
ERASED = "_erased"

# Place of the customer among the fields of a survey line, by form.
CUSTOMER_FIELD = {"A": 0, "B": 1}


def is_customer(value: Column, name: str | None) -> Column:
    """Whether ``value`` is ``name``, whatever the case and the white space around it; no value is a blank name."""
    wanted = (name or "").strip().lower()
    return F.coalesce(ustrip(F.lower(value)) == wanted, F.lit(False)) if wanted else F.lit(False)


def _flagged_by(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with :data:`ERASED` set where ``key`` is among the one column of ``keys``; no row is repeated."""
    found = keys.distinct().toDF("_found")
    return rows.join(found, key == F.col("_found"), "left").withColumn(ERASED, F.col("_found").isNotNull()).drop("_found")


def customer_rows(tables: dict[str, DataFrame], name: str | None) -> dict[str, DataFrame]:
    """The tables with :data:`ERASED` set on the rows that belong to the customer.

    Rows without the name are found through their keys: contract lines by the customer numbers that occur
    with the name, stored model replies by the survey lines they answer.
    """
    lines, surveys = tables["contract_lines"], tables["survey_rows"]
    field = F.coalesce(*[F.when(F.col("form") == form, F.get("fields", F.lit(i))) for form, i in CUSTOMER_FIELD.items()])
    answered = (F.col("line_no") >= 2) & is_customer(field, name)
    request = F.concat_ws(":", "source_file", "line_no")
    survey_reply = F.when(F.col("task") == "survey", F.col("request_key"))
    label = F.regexp_extract("content", r"(?s)Kunde/Modul: (.*?) \| Feedback: ", 1)
    return {
        "backlog_items": tables["backlog_items"].withColumn(ERASED, is_customer(F.col("customer"), name)),
        "contract_lines": _flagged_by(lines.withColumn("_named", is_customer(F.col("kunde"), name)), F.col("kundennr"),
                                      lines.where(is_customer(F.col("kunde"), name)).select("kundennr"))
        .withColumn(ERASED, F.col(ERASED) | F.col("_named")).drop("_named"),
        "survey_rows": surveys.withColumn(ERASED, F.coalesce(answered, F.lit(False))),
        "model_replies": _flagged_by(tables["model_replies"], survey_reply, surveys.where(answered).select(request)),
        "feedback_vectors": tables["feedback_vectors"].withColumn(ERASED, is_customer(label, name)),
    }


def erase_customer(spark: SparkSession, tables_dir: str, cleaned_dir: str, name: str | None) -> DataFrame:
    """Write every table of ``tables_dir`` without the customer's rows to ``cleaned_dir``.

    Returns ``table_name``, ``n_removed`` and ``n_kept``, counted while the tables are written.
    """
    if table_path(tables_dir, "") == table_path(cleaned_dir, ""):
        raise ValueError("the cleaned tables need a folder of their own")
    counts = []
    for table, rows in customer_rows({t: read_table(spark, tables_dir, t) for t in TABLES}, name).items():
        seen = Observation()
        rows = rows.observe(seen, F.count_if(ERASED).alias("removed"), F.count_if(~F.col(ERASED)).alias("kept"))
        rows.where(~F.col(ERASED)).drop(ERASED).write.parquet(table_path(cleaned_dir, table))
        counts.append((table, seen.get["removed"], seen.get["kept"]))
    return spark.createDataFrame(counts, "table_name string, n_removed bigint, n_kept bigint")


def customer_erasure(spark: SparkSession, tables_dir: str, name: str = "Stadt Nordhafen") -> DataFrame:
    """How many rows of each table belonged to the customer; the cleaned tables lie in the working folder."""
    return erase_customer(spark, tables_dir, work_dir(spark, "erasure"), name)
