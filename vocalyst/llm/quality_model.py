"""A text quality classifier: naive Bayes features under a linear support vector machine.

Every text becomes the set of its hashed word shapes, words and word pairs. For each
feature the log-ratio of its frequency in good and in bad texts is learned (a Spark
aggregate over a fixed number of buckets). The indicators are
scaled by these ratios, and a linear hinge-loss model is fitted to them by dual coordinate
descent. Its margins become probabilities by logistic scaling on labelled rows that the fit
has not seen. All of this learns from a bounded sample of the labelled rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches, stored, texts_of

BUCKETS = 1 << 18
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|\n")


class Features:
    """Bucket numbers of a text: its tokens, token pairs and the share of repeated tokens, each once."""

    def __init__(self, memory: int = 1_000_000):
        self.known: dict[str, int] = {}
        self.memory = memory

    def _hash(self, token: str) -> int:
        if len(self.known) > self.memory:
            self.known.clear()
        # Long numbers and letter runs of any content share a bucket by shape.
        shape = "0" * min(len(token), 6) if token[0].isdigit() else token.lower()
        return self.known.setdefault(token, zlib.crc32(shape.encode("utf-8", "surrogatepass")))

    def __call__(self, text: str) -> np.ndarray:
        known = self.known
        tokens = TOKEN.findall(text)
        codes = np.array([known[t] if t in known else self._hash(t) for t in tokens], np.uint64)
        if len(codes) == 0:
            return np.array([0], np.int64)
        pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
        distinct = np.unique(codes)
        marks = [  # coarse statistics as indicators, so they weigh like any other feature
            f"length {int(np.log2(len(codes)))}",
            f"distinct {int(20 * len(distinct) / len(codes))} {int(np.log2(len(codes))) // 2}",
            f"pairs {int(20 * len(np.unique(pairs)) / len(codes))}",
            f"letters {int(20 * sum(map(str.isalpha, tokens)) / len(tokens))}",
            f"characters {int(2 * len(text) / len(tokens))}",
        ]
        extra = np.array([zlib.crc32(m.encode()) for m in marks], np.uint64)
        mixed = np.concatenate([distinct, pairs, extra]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)
        return np.unique(mixed.astype(np.int64))


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 0.1,
              epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear hinge-loss model on ``ratios``-scaled indicators, by dual coordinate descent."""
    weights, alpha = np.zeros(len(ratios)), np.zeros(len(rows))
    scaled = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    order, rng = np.arange(len(rows)), np.random.default_rng(seed)
    for _ in range(epochs):
        rng.shuffle(order)
        for i in order:
            slack = 1 - labels[i] * (weights[rows[i]] @ scaled[i])
            new = min(max(alpha[i] + slack, 0.0), cost)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * labels[i] * scaled[i]
                alpha[i] = new
    return weights


def fit_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into the probability of label 1 (Newton steps on the log-loss)."""
    x, y, w = np.c_[margins, np.ones(len(margins))], (labels > 0).astype(float), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - y) + 1e-3 * w)
    return float(w[0]), float(w[1])


def sampled(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``labels`` (``id``, ``label``), about those with the smallest id hashes."""
    hashed = labels.withColumn("id_hash", F.xxhash64("id"))
    share = min(1.0, 1.1 * max_rows / max(labels.count(), 1))
    # The hash limit comes first, so that only rows of about the sample's number are sorted anywhere.
    near = hashed.where(F.shiftrightunsigned("id_hash", 11) < int(share * 2**53))
    return near.orderBy("id_hash").limit(max_rows)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> dict:
    """Fit on ``docs`` (``id``, ``text``) and their ``labels`` (``id``, ``label`` 0 or 1): ``ratios``, ``weights``, ``slope``, ``offset``.

    ``max_rows`` bounds the labels that are learned from. Without any every score is one half. Repeated rows of
    an id count each time; null ids have no label.
    """
    spark = docs.sparkSession
    # The sample is small by its bound, so it is sent to the texts and not the other way round.
    labelled = docs.join(F.broadcast(sampled(labels, max_rows)), "id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for b in batches:
            sets = [features(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("id_hash"), b.column("label"), pa.array([s.tolist() for s in sets], pa.list_(pa.int32()))],
                ["id_hash", "label", "buckets"])

    rows = stored(map_batches(labelled.select("id_hash", F.col("label").cast("int"), "text"),
                              featurize, "id_hash long, label int, buckets array<int>"), "quality-features")
    counts = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    good, bad = np.ones(BUCKETS), np.ones(BUCKETS)  # at most BUCKETS rows come back
    for bucket, g, b in counts.toPandas().itertuples(index=False):
        good[bucket] += g
        bad[bucket] += b
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(h, y, np.array(x)) for b in batches for h, y, x in zip(
            *(b.column(c).to_pylist() for c in ("id_hash", "label", "buckets")), strict=True)]
        got.sort(key=lambda r: r[0])
        sets, labels = [x for _, _, x in got], np.array([2 * y - 1 for _, y, _ in got])
        weights, slope, offset = np.zeros(BUCKETS), 0.0, 0.0
        if len(set(labels)) == 2:
            part = max(1, len(sets) * 4 // 5)
            weights = fit_hinge(sets[:part], labels[:part], ratios)
            slope, offset = fit_scale(np.array([margin(s, ratios, weights) for s in sets[part:]]), labels[part:])
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype("<f8").tobytes()]), pa.array([slope]), pa.array([offset])],
            ["weights", "slope", "offset"])

    model = map_batches(rows.coalesce(1), fit, "weights binary, slope double, offset double").first()
    return {"ratios": ratios, "weights": np.frombuffer(model["weights"], "<f8"), "slope": model["slope"],
            "offset": model["offset"]}


def margin(buckets: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> float:
    scaled = ratios[buckets]
    return float(weights[buckets] @ scaled / max(np.linalg.norm(scaled), 1e-9))


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col`` and ``score``, the probability of good quality. Null reads as empty."""
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, m = Features(), shared.value
        for b in batches:
            raw = np.array([margin(features(t), m["ratios"], m["weights"]) for t in b.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(1 / (1 + np.exp(-np.clip(raw * m["slope"] + m["offset"], -30, 30))))],
                ["id", "score"])

    return map_batches(rows, run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all ids, which no model sees while it learns."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that learned on the labelled rows outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.col("quality").isNotNull() & ~held_out())
    model = train(texts_of(docs), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
