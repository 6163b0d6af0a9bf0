"""Feedback documents fit for a hosted model: no contact data and no customer names.

A name can only occur in a text that holds the name's longest word. So texts and names meet at that word, and each
text is searched for the few names that come with it, not for all customers there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.functions.text import scrub_pii, ustrip
from vocalyst.plans.retrieval import feedback_documents
from vocalyst.session import ship_package
from vocalyst.sources.tables import read_table

NAME_PLACEHOLDER = "[KUNDE ENTFERNT]"


def replace_names(text: str, names: list[str]) -> tuple[str, int]:
    """``text`` with each of the lower-case ``names`` replaced, and how many were; the longest of several wins.

    A name counts only between characters that are neither letters nor digits.
    """
    parts = [c.lower() for c in text]
    lowered, origin = "".join(parts), [i for i, part in enumerate(parts) for _ in part]
    longest_first = "|".join(re.escape(n) for n in sorted(names, key=lambda n: (-len(n), n)))
    out, done, n = [], 0, 0
    for m in re.finditer(rf"(?<![^\W_])(?:{longest_first})(?![^\W_])", lowered):
        start, end = origin[m.start()], origin[m.end() - 1] + 1
        out += [text[done:start], NAME_PLACEHOLDER]
        done, n = end, n + 1
    return "".join([*out, text[done:]]), n


def _words(text: str) -> Column:
    """The runs of letters and digits of a lower-case text; a text without any has one empty word."""
    runs = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return F.when(F.size(runs) > 0, runs).otherwise(F.array(F.lit("")))


def without_names(documents: DataFrame, names: DataFrame) -> DataFrame:
    """``row_id``, ``content`` and ``n_names`` of ``documents`` once the ``names`` (one column) are replaced in them."""
    ship_package(documents.sparkSession)
    known = names.toDF("name").select(F.lower(ustrip("name")).alias("name")).where("name <> ''").distinct()
    longest = F.array_max(F.transform(_words("name"), lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    # Names without a letter or digit can stand in any text.
    runs = F.array_union(_words("lowered"), F.array(F.lit("")))
    # Texts compress so well that their stored size says little; the hints keep Spark from sending them to every task.
    found = documents.withColumn("lowered", F.lower("content")).select("row_id", "lowered", F.explode(runs).alias("word")).join(
        known.select("name", longest.alias("word")).hint("merge"), "word").where(F.col("lowered").contains(F.col("name")))
    per_text = found.groupBy("row_id").agg(F.collect_set("name").alias("names"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [replace_names(text, list(own)) if own is not None and len(own) else (text, 0)
                    for text, own in zip(batch["content"], batch["names"], strict=True)]
            yield pd.DataFrame({"row_id": batch["row_id"], "content": [t for t, _ in done], "n_names": [n for _, n in done]})

    return documents.join(per_text.hint("merge"), "row_id", "left").select("row_id", "content", "names").mapInPandas(
        run, "row_id long, content string, n_names long")


def shareable_feedback_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feedback documents without e-mail addresses, phone numbers, IBANs and the names of known customers."""
    names = read_table(spark, tables_dir, "contract_lines").select("kunde").union(
        read_table(spark, tables_dir, "backlog_items").select("customer")).distinct()
    documents = feedback_documents(spark, tables_dir).select("row_id", scrub_pii("content").alias("content"))
    return without_names(documents, names)
