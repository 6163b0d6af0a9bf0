"""Quality rules: text statistics, and lines that too many documents of one host repeat.

Menus, cookie notices and footers recur on every page of a host. Each line is
normalised and hashed, the distinct documents that hold it are counted per host,
and lines above the limit are taken out. A document that loses most of its words
that way had little text of its own and is rejected.

One document keeps each common line: the one with the smallest id, if possible among
those that pass the other rules. Of a large group of near copies one thus stays.

Copies of one page would make all its lines look like boilerplate. Equal texts of a
host are therefore found by a digest beforehand and count as one document.

Everything is a DataFrame expression. The count is an aggregate with a map-side
part, so a host with a third of all rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.llm.common import SPACE, keep_rows, stored, texts_of

SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words of ``text``; splitting at one plain character is much faster than at a pattern."""
    for char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """How many words lie in windows of ``window`` words that occur at least twice among ``words``."""

    def hashes(w: Column) -> Column:
        count = F.greatest(F.size(w) - (window - 1), F.lit(0))
        return F.transform(F.slice(w, 1, count), lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]).alias("h"), i.alias("i")))

    def repeats(s: Column) -> Column:  # sorted, so equal windows are neighbours
        return F.transform(s, lambda x, k: F.when(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"]))

    found = F.array_compact(bound(F.sort_array(bound(words, hashes)), repeats))
    covered = F.flatten(F.transform(found, lambda i: F.array(*[i + k for k in range(window)])))
    return F.size(F.array_distinct(covered))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **more: Column) -> DataFrame:
    """Per row: ``id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``more``.

    An empty or null text has zeros everywhere.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    split = texts_of(docs, id_col, text_col, **more).select(
        "id", *more, words_of(text).alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
    )
    return split.select(
        "id", *more,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def line_columns(docs: DataFrame, text_col: str, host_col: str) -> dict[str, Column]:
    """Per document: ``host``, ``doc`` (both hashed), and hash and length of each line; blank lines have no hash."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    host = F.xxhash64(F.coalesce(docs[host_col].cast("string"), F.lit("")))
    norm = F.regexp_replace(F.lower(text), "[0-9 \t\x0B\f\r]+", " ")
    keys = F.transform(F.split(norm, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(host, F.trim(x))))
    sizes = F.transform(F.split(text, "\n"), lambda x: F.char_length(x))
    return {"host": host, "doc": F.xxhash64(host, text), "keys": keys, "sizes": sizes}


def common_lines(rows: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """Hashes (``key``) of the lines that too many distinct documents of their host hold."""
    texts = rows.groupBy("host", "doc").agg(F.first("keys").alias("keys"))  # copies of a text count once
    lines = texts.select("host", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    counts = lines.groupBy("host", "key").agg(F.count(F.lit(1)).alias("documents"))
    hosts = rows.groupBy("host").agg(F.count_distinct("doc").alias("all_documents"))
    return (
        counts.where(F.col("documents") > max_documents).join(hosts, "host")
        .where(F.col("documents") > max_share * F.col("all_documents")).select("key")
    )


def removed_lines(rows: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """Per ``doc`` that loses lines: their hashes, ``removed``. ``rows``: ``id``, ``failed`` and :func:`line_columns`."""
    common = stored(common_lines(rows, max_documents, max_share), "common-lines")
    rank = F.struct("failed", F.col("id").isNull().alias("no_id"), "id", "doc")
    hits = rows.select("doc", rank.alias("rank"), F.explode(F.array_distinct("keys")).alias("key")).join(common, "key")
    keepers = stored(hits.groupBy("key").agg(F.min("rank").alias("keeper")), "line-keepers")
    return stored(
        hits.join(keepers, "key").where(F.col("doc") != F.col("keeper.doc"))
        .groupBy("doc").agg(F.collect_set("key").alias("removed")), "removed-lines")


def with_verdicts(rows: DataFrame, max_documents: int = 20, max_share: float = 0.01, min_left: float = 0.4) -> DataFrame:
    """``rows`` (see :func:`removed_lines`) with ``removed``, ``line_chars``, ``left_chars`` and ``depleted``."""

    def chars(counts: Callable[[Column], Column]) -> Column:
        sizes = F.zip_with("keys", "sizes", lambda key, size: F.when(counts(key), size).otherwise(0))
        return F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)

    removed = F.coalesce("removed", F.array().cast("array<bigint>"))
    return (
        rows.join(removed_lines(rows, max_documents, max_share), "doc", "left").withColumn("removed", removed)
        .withColumn("line_chars", chars(lambda key: key.isNotNull()))
        .withColumn("left_chars", chars(lambda key: key.isNotNull() & ~F.array_contains("removed", key)))
        .withColumn("depleted", F.col("left_chars") < min_left * F.col("line_chars"))
    )


def line_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  **limits) -> DataFrame:
    """Per document: ``id``, ``line_chars``, ``left_chars``, ``depleted`` and ``clean_text`` without common lines.

    ``limits``: a line is common when more than ``max_documents`` (20) distinct documents of its host
    hold it, and more than the share ``max_share`` (0.01) of them, so a growing host needs more.
    The document with the smallest id keeps it. A document is depleted when a smaller share of its
    characters than ``min_left`` (0.4) is left.
    Lines compare lower-cased, with runs of digits and white space as one space. Documents
    without a line to compare are missing from the result. A null host is a host of its own.
    Equal texts of a host count as one document and share its verdict.
    """
    rows = texts_of(docs, id_col, text_col, failed=F.lit(False), **line_columns(docs, text_col, host_col))
    lines = F.zip_with("keys", F.split("text", "\n"), lambda key, line: F.when(
        key.isNotNull() & ~F.array_contains("removed", key), line))
    return with_verdicts(rows, **limits).where(F.size(F.array_compact("keys")) > 0).select(
        "id", "line_chars", "left_chars", F.array_join(lines, "\n").alias("clean_text"), "depleted")


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                   min_words: int = 50, max_repeat_percent: int = 50, **limits) -> DataFrame:
    """Statistics and verdict per document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them in repeated three-word windows. ``kept``: neither that nor depleted
    by common lines (``limits`` as for :func:`line_verdicts`).
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = text_statistics(docs, id_col, text_col, **line_columns(docs, text_col, host_col))
    rows = stored(stats.withColumn("failed", failed), "text-statistics")
    return with_verdicts(rows, **limits).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), (~F.col("failed") & ~F.col("depleted")).alias("kept"), "left_chars")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return keep_rows(docs, quality_report(docs).where("kept").select("doc_id"))
