"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text is read as runs of letters, lower-cased, with everything between them as one
boundary. Its one- to four-letter grams, boundaries included, fall into a fixed number of
buckets. Spark adds up the grams of each language over all labelled texts; what comes back
is one small table of log-probabilities per language, which is broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches, texts_of
from vocalyst.llm.quality_model import held_out

BUCKETS = 1 << 16
LONGEST = 4
PIECE = 1 << 18  # characters handled at a time
UNKNOWN = "und"
_DOCUMENTS = -1  # stands in the place of a bucket for the number of texts of a language


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def grams(text: str) -> list[np.ndarray]:
    """The bucket of the gram of 1 to ``LONGEST`` characters at each place; ``BUCKETS`` where there is none.

    A boundary stands only first or last in a gram, so no gram spans two words, or two texts joined by a line break.
    """
    codes = letters()[np.frombuffer(f"\n{text}\n".encode("utf-32-le"), "<u4")].astype(np.uint64)
    letter = codes != 0
    out, rolled, inner = [], codes, np.ones(len(codes) - 1, bool)
    for size in range(1, LONGEST + 1):
        if size > 1:
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[size - 1:]
        if size > 2:
            inner = inner[:-1] & letter[size - 2:-1]
        real = [letter, letter[:-1] | letter[1:]][size - 1] if size < 3 else inner
        bucket = (rolled + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
        whole = np.full(len(codes), BUCKETS, np.int64)
        whole[:len(rolled)][real] = bucket[real]
        out.append(whole)
    return out


def pieces(texts: list[str]) -> Iterator[tuple[int, str]]:
    """``(row, part of its text)``; texts beyond ``PIECE`` characters come in several parts."""
    for row, text in enumerate(texts):
        for start in range(0, len(text), PIECE):
            yield row, text[start:start + PIECE]


def joined(parts: Iterator[tuple[int, str]]) -> Iterator[tuple[list[int], list[str]]]:
    """The parts in groups of about ``PIECE`` characters."""
    rows, texts, size = [], [], 0
    for row, text in parts:
        rows.append(row)
        texts.append(text)
        size += len(text) + 1
        if size > PIECE:
            yield rows, texts
            rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def train(labelled: DataFrame, smoothing: float = 0.5) -> dict:
    """``languages`` and their ``table`` of log-probabilities and ``priors`` from ``labelled`` (``text``, ``lang``).

    Every row with a language counts, repeated rows each time. A task holds one array of
    ``BUCKETS`` counts per language it meets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        texts_seen: dict[str, int] = {}
        for b in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                total = found.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                texts_seen[lang] = texts_seen.get(lang, 0) + len(texts)
                for _, group in joined(pieces(texts)):
                    for buckets in grams("\n".join(group)):
                        total += np.bincount(buckets, minlength=BUCKETS + 1)
        for lang, total in found.items():
            used = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1), pa.string()), pa.array(np.append(used, _DOCUMENTS), pa.int32()),
                 pa.array(np.append(total[used], texts_seen[lang]))], ["lang", "bucket", "n"])

    rows = texts_of(labelled, "lang", lang=F.col("lang").cast("string")).where("lang is not null").select("lang", "text")
    counts = map_batches(rows, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most BUCKETS + 1 rows a language
    languages = sorted(found["lang"].unique())
    table, priors = np.zeros((len(languages), BUCKETS + 1)), np.zeros(len(languages))
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        of_texts = own["bucket"] == _DOCUMENTS
        priors[i] = own["n"][of_texts].sum()
        seen = np.full(BUCKETS, smoothing)
        seen[own["bucket"][~of_texts]] += own["n"][~of_texts]
        table[i, :BUCKETS] = np.log(seen / seen.sum())
    return {"languages": languages, "table": table, "priors": np.log(priors / max(priors.sum(), 1))}


def log_scores(texts: list[str], model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Joint log-probability of each text with each language, and which texts hold a letter."""
    scores = np.tile(model["priors"], (len(texts), 1))
    lettered = np.zeros(len(texts), bool)
    for rows, group in joined(pieces(texts)):
        sizes = np.array([len(t) + 1 for t in group])
        starts = np.cumsum(sizes) - sizes  # a text's grams begin with the boundary before it
        buckets = [b[:sizes.sum()] for b in grams("\n".join(group))]
        np.logical_or.at(lettered, rows, np.logical_or.reduceat(buckets[0] != BUCKETS, starts))
        for i, row in enumerate(model["table"]):
            at = row[buckets[0]]
            for b in buckets[1:]:
                at += row[b]
            np.add.at(scores[:, i], rows, np.add.reduceat(at, starts))
    return scores, lettered


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``lang_pred`` and ``score``, the probability of that language.

    A text that is null, empty or without a letter is ``und`` with score 0, and so is every text
    if the model has learned no language. Repeated rows and null ids are scored like any other.
    """
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # half a megabyte a language, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value["languages"]
        for b in batches:
            texts = b.column("text").to_pylist()
            names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if languages:
                scores, lettered = log_scores(texts, shared.value)
                best = scores.argmax(axis=1)
                odds = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                names = [languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
                sure = np.where(lettered, 1 / odds, 0.0)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(names, pa.string()), pa.array(sure)],
                                             ["id", "lang_pred", "score"])

    return map_batches(rows, run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that learned on the labelled rows outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    apart = F.coalesce(held_out(), F.lit(False))
    model = train(docs.where(~apart & F.col("text").isNotNull()))
    return identify(docs, model).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
