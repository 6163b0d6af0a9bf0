"""Exact de-duplication that stays even when one text makes up a third of all rows.

Texts are equal when they agree after all white space is deleted. Three stages
combine them, and each compares the whole normalised text, not only its digest:

1. inside every task (the map side of the first aggregate),
2. per digest and salt, so a huge group is spread over many tasks,
3. the winners of the salts per digest.

Documents then learn their group's winner through a join on the digest. Should two
different texts ever share a digest, their groups are told apart by the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.llm.common import keep_rows, numbered, stored, texts_of


def without_space(text: Column) -> Column:
    for char in " \t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32,
                     digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Per row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    The row with the longest original text stays (in code points), then the smallest id.
    Null counts as empty, and all empty texts are equal. Repeated rows of an id count
    each in ``group_size`` and carry the same verdict. A null id loses ties.
    """
    norm = without_space(F.col("text"))
    rows = texts_of(docs, id_col, text_col).select("id", F.char_length("text").alias("n"), norm.alias("norm"))
    rows = rows.withColumn("digest", digest(F.col("norm")))
    # The smallest struct wins: more characters first, then the smaller id.
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id")))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("digest", "salt", "norm").agg(best.alias("best"), F.count(F.lit(1)).alias("size"))
    )
    groups = salted.repartition("digest").groupBy("digest", "norm").agg(
        F.min("best").alias("best"), F.sum("size").alias("size"))
    clash = F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1
    winners = stored(
        groups.withColumn("clash", clash).where("size > 1 or clash")
        .select("digest", "norm", "clash", "size", F.col("best.id").alias("keep_id")), "exact-groups")
    # A digest that names one text only identifies it; if any names two, the join compares the texts as well.
    on = ["digest"] if winners.where("clash").isEmpty() else ["digest", "norm"]
    members = rows.select("id", *on).join(winners.select(*on, "keep_id", "size"), on, "left")
    grouped = F.col("size").isNotNull()
    return members.select(
        F.col("id").alias(id_col),
        F.when(grouped, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.when(grouped, F.col("keep_id").eqNullSafe(F.col("id"))).otherwise(True).alias("kept"),
        "digest",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy that stays for every document, with the SHA-256 of its normalised text."""
    groups = duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumnRenamed("digest", "text_sha256")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns; null and repeated ids merge nothing else."""
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = duplicate_groups(rows.select(key.alias("key"), "text"), "key").where("kept").select("key._row")
    return keep_rows(rows, kept, "_row").drop("_row")
