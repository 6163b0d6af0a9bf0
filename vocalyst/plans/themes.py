"""Recurring problems without a language model: wordings that many texts share, merged into themes.

A wording is a pair of neighbouring words. Pairs that a hundredth of all texts hold are frequent; there are
at most a hundred times as many of them as a text has pairs on average, whatever the number of texts. Pairs
that mostly occur together form a theme.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.operators.components import connected_components
from vocalyst.session import materialize, ship_package, work_dir
from vocalyst.sources.reports import store_reports
from vocalyst.sources.tables import read_table

FREQUENT_PERCENT = 1
TOGETHER_PERCENT = 50
REPORT_TITLE = "# Wiederkehrende Probleme"
REPORTED_THEMES = 5
_HELD_CODES = 2_000_000


def word_pairs(text: str) -> Column:
    """The distinct pairs of neighbouring words of a text: runs of letters and digits, lower-cased."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    both = F.filter(F.arrays_zip(words.alias("a"), following.alias("b")), lambda p: p["b"].isNotNull())
    return F.array_distinct(F.transform(both, lambda p: F.concat_ws(" ", p["a"], p["b"])))


def together(sets: DataFrame) -> DataFrame:
    """``src, dst, n``: how many of the ``sets`` (``pairs``, an array of numbers) hold both; ``src`` is the smaller.

    Tasks add up their sets before they send anything, so frequent combinations travel once per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(codes: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(codes), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found >> 32), pa.array(found & 0xFFFFFFFF), pa.array(n)],
                                              ["src", "dst", "n"])

        held, size = [], 0
        for batch in batches:
            for numbers in batch.column("pairs").to_pylist():
                ids = np.sort(np.array(numbers, np.int64))
                for at in range(len(ids) - 1):
                    held.append(ids[at] << 32 | ids[at + 1:])
                    size += len(held[-1])
                    if size > _HELD_CODES:
                        yield flush(held)
                        held, size = [], 0
        if held:
            yield flush(held)

    ship_package(sets.sparkSession)
    return sets.select("pairs").mapInArrow(count, "src long, dst long, n long").groupBy("src", "dst").agg(F.sum("n").alias("n"))


def recurring_themes(texts: DataFrame) -> DataFrame:
    """Themes of ``texts`` (``kind``, ``text``): ``theme, pairs, n_by_kind, n_texts, rank``.

    ``theme`` is the pair held by most texts, ``n_by_kind`` a map from kind to the number of texts that hold
    any of the ``pairs``. Null texts don't count; without frequent pairs there are no themes.
    """
    held = materialize(texts.where("text is not null").select(
        F.monotonically_increasing_id().alias("id"), "kind", word_pairs("text").alias("pairs")))
    total = held.count()
    exploded = held.select("id", "kind", F.explode("pairs").alias("pair"))
    enough = F.col("n") * 100 >= FREQUENT_PERCENT * total
    frequent = materialize(exploded.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where(enough).withColumn(
        "number", F.row_number().over(Window.orderBy("pair")).cast("long")))  # bounded, see above
    marked = materialize(exploded.join(F.broadcast(frequent.select("pair", "number")), "pair").groupBy("id", "kind").agg(
        F.collect_list("number").alias("pairs")))
    counts = frequent.select("number", "n")
    a, b = counts.toDF("src", "n_src"), counts.toDF("dst", "n_dst")
    edges = together(marked).join(a, "src").join(b, "dst").where(
        F.col("n") * 100 >= TOGETHER_PERCENT * (F.col("n_src") + F.col("n_dst") - F.col("n")))
    groups = connected_components(counts.select(F.col("number").alias("row_id")), edges.select("src", "dst"))
    themed = materialize(frequent.join(groups.select(F.col("row_id").alias("number"), "group_id"), "number"))
    named = themed.groupBy("group_id").agg(
        F.min(F.struct(-F.col("n"), "pair"))["pair"].alias("theme"), F.array_sort(F.collect_list("pair")).alias("pairs"))
    voiced = marked.select("id", "kind", F.explode("pairs").alias("number")).join(
        F.broadcast(themed.select("number", "group_id")), "number").select("id", "kind", "group_id").distinct()
    by_kind = voiced.groupBy("group_id", "kind").agg(F.count(F.lit(1)).alias("n")).groupBy("group_id").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "n"))).alias("n_by_kind"), F.sum("n").alias("n_texts"))
    order = Window.orderBy(F.col("n_texts").desc(), "theme")
    return named.join(by_kind, "group_id").select(
        "theme", "pairs", "n_by_kind", "n_texts", F.row_number().over(order).cast("long").alias("rank"))


def theme_report(themes: DataFrame) -> DataFrame:
    """``markdown``: the largest themes with the number of texts that voice them."""
    line = F.concat(F.lit("\n"), F.col("rank").cast("string"), F.lit(". "), "theme", F.lit(" ("),
                    F.col("n_texts").cast("string"), F.lit(" Texte)"))
    top = themes.where(F.col("rank") <= REPORTED_THEMES).agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("l"))
    return top.select(F.concat(F.lit(REPORT_TITLE + "\n"), F.array_join("l.line", "")).alias("markdown"))


def recurring_problem_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of ticket extracts and survey feedback by how many texts voice them; the five largest become a report."""
    texts = read_table(spark, tables_dir, "ticket_extracts").select(F.lit("ticket").alias("kind"), "text").unionByName(
        read_table(spark, tables_dir, "backlog_items").select(F.lit("survey").alias("kind"), "text"))
    themes = materialize(recurring_themes(texts))
    store_reports(spark, work_dir(spark, "report-store"), "epics", theme_report(themes))
    n = {kind: F.coalesce(F.try_element_at("n_by_kind", F.lit(kind)), F.lit(0)) for kind in ("ticket", "survey")}
    return themes.select("theme", "pairs", n["ticket"].alias("n_tickets"), n["survey"].alias("n_survey"), "rank")
