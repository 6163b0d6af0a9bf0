"""Link texts whose sets of word n-grams have a high Jaccard similarity, and group the links.

The join indexes a few tokens (hashed n-grams) of every set and compares only sets that meet:

- Tokens are ordered from rare to frequent. Linked sets share a token among their first
  ``n - ceil(t*n) + 1`` tokens, so a set is found by those of them that are rare.
- A set that has too few rare tokens can only link to sets with which it shares frequent
  ones. One frequent token would bring far too many sets together, so its prefix is extended
  and pairs of neighbouring frequent tokens are indexed instead. Linked sets differ in a
  bounded number of tokens, each of which breaks at most one pair, so some pair survives.
- Candidates are verified on the whole texts.

Equal sets are joined first and compared once. Sets that meet at a token are first compared
with one of them, the hub; only sets that this leaves in different groups are compared
with each other. A group of near copies thus costs a comparison per copy, not per pair.

Frequencies come from a table of hash buckets that counts every token of every text. It has
a fixed size, so it can be sent to all tasks. Its collisions change the order, never a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.llm.common import discard, in_small_batches, keep_rows, map_batches, numbered, stored, texts_of
from vocalyst.llm.hashing import BASE, BucketCounter, RollingHash, mixed, rows_with, sent_keys
from vocalyst.operators.components import connected_components

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Shingler:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of a text, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """

    def __init__(self, words: int):
        self.words, self.rolling = words, RollingHash()

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text.lower(), np.uint8)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges) == 0:
            return np.zeros(0, np.uint64)
        words = self.rolling.between(data, edges[::2], edges[1::2])
        size = min(self.words, len(words))
        out = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            out = mixed(out * np.uint64(BASE) + words[k:k + len(out)])
        return np.unique(out)


def _texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    return batch.column(column).cast(pa.binary()).to_pylist()


COUNTER, PAIRS = BucketCounter(blocks=1024), BucketCounter(blocks=4096)


def _frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Class 0 (rare) to 3 (frequent) of each bucket, two bits each."""
    usual = counts.mean()  # what collisions alone put into a bucket
    kind = np.digitize(counts - usual, [1 + 3 * usual**0.5, 48 + 8 * usual**0.5, 1000 + 16 * usual**0.5])
    four = kind.astype(np.uint8).reshape(-1, 4)
    return four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6


def index_tokens(tokens: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set: rare tokens of its prefix, and neighbouring frequent ones if those are too few."""
    n = len(tokens)
    shared = -(-percent * n // 100)  # the least a linked set has in common
    bucket = COUNTER.bucket(tokens)
    kind = classes[bucket >> np.uint64(2)] >> (2 * (bucket & np.uint64(3))).astype(np.uint8) & 3
    rare = tokens[kind < 2]
    rare = rare[np.argsort(kind[kind < 2], kind="stable")]
    need = n - shared + 1
    if len(rare) >= need:
        return mixed(rare[:need])  # small hashes by choice; mixed again they fill all buckets evenly
    frequent = tokens[kind >= 2]
    # No rare token is shared: each of them is a difference, and the rest of the sets may differ in this many more.
    missing = n - shared - len(rare)
    differ = (100 - percent) * n // percent - len(rare)
    chosen = frequent[:differ + missing + 2]
    return np.concatenate([mixed(rare), mixed(chosen[:-1] * np.uint64(BASE) + chosen[1:])])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """Per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id its links reach.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their shingle sets. Null and empty
    texts have no shingles and link to nothing. Ids must be integers; a null id forms no links, and
    repeated rows of an id share its group.
    """
    rows = texts_of(docs, id_col, text_col)
    classes = docs.sparkSession.sparkContext.broadcast(
        COUNTER.summary(rows, lambda: Shingler(words), _frequency_classes))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in in_small_batches(batches):
            sets = [shingles(t) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([index_tokens(s, classes.value, percent).tobytes() if len(s) else b"" for s in sets],
                         pa.binary()),
            ], ["id", "n", "digest", "signatures"])

    signed = stored(map_batches(rows, sign, "id long, n long, digest binary, signatures binary"), "signatures")
    classes.destroy()  # what used it is stored; the session's driver would keep it otherwise
    # Most signatures occur once; a table of bits rules them out before anything is shuffled.
    repeated = docs.sparkSession.sparkContext.broadcast(PAIRS.repeated(
        signed.select(F.col("signatures").alias("text")), lambda: lambda data: np.frombuffer(data, np.uint64)))

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            tokens = [np.frombuffer(t, np.uint64) for t in _texts(batch, "signatures")]
            sizes = [len(t) for t in tokens]
            tokens = np.concatenate(tokens or [np.zeros(0, np.uint64)])
            rows = pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(tokens.view(np.int64))], ["at", "token"])
            rows = rows.filter(pa.array(PAIRS.contains(repeated.value, tokens)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows.column("at")) for c in ("id", "n")), rows.column("token")],
                ["id", "n", "token"])

    equal = signed.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("first"))
    sets = stored(signed.select("id", "n", "digest").join(equal, "digest", "left").select(
        "id", "n", F.coalesce("first", "id").alias("first")), "sets")
    # The closest sets to one of n shingles have n + 1; where even those are too far off, only equal sets link.
    distinct = sets.where(F.expr("id = first") & (F.col("n") * (100 - percent) >= percent)).select("id").distinct()
    index = map_batches(signed.select("id", "n", "signatures").where("id is not null"), unroll,
                        "id long, n long, token long").join(distinct, "id", "left_semi")
    index = stored(index, "index")
    discard(signed)
    repeated.destroy()
    hubs = index.groupBy("token").agg(
        F.min(F.struct("id", "n")).alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stored(index.join(hubs, "token").select("token", "id", "n", "hub"), "meetings")
    discard(index)
    # Sets of too different size cannot link.
    fits = F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent

    spokes = stored(met.where((F.col("id") != F.col("hub.id")) & fits).select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), "spokes")
    links = _verified(rows, spokes, words, percent)
    nodes = met.select("id").distinct()
    groups = connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")), "id")
    groups = stored(groups.select("id", "group_id"), "groups")
    # Tokens where more than one group meets: compare across the groups.
    placed = met.select("token", "id", "n").join(groups, "id")
    mixed = placed.groupBy("token").agg(F.min("group_id").alias("lo"), F.max("group_id").alias("hi")).where("lo < hi")
    open_rows = stored(placed.join(mixed.select("token"), "token"), "open-tokens")
    right = open_rows.toDF(*[f"{c}_b" for c in open_rows.columns])
    across = open_rows.join(right, (F.col("token") == F.col("token_b")) & (F.col("group_id") < F.col("group_id_b")) & (
        F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent)).select(
        F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()
    across = stored(across.join(spokes, ["a", "b"], "left_anti"), "across")
    discard(spokes, groups, open_rows)
    more = _verified(rows, across, words, percent)
    discard(across)
    edges = links.unionByName(more).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    final = connected_components(nodes, edges, "id").select(F.col("id").alias("first"), F.col("group_id"))
    return sets.select("id", "n", "first").join(final, "first", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("group_id", "first").alias("component_id"))


def _verified(rows: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts link, compared shingle by shingle."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, last, left = Shingler(words), None, None
        for batch in in_small_batches(batches):
            a, b, links = batch.column("a").to_pylist(), batch.column("b"), []
            for key, x, y in zip(a, _texts(batch, "text_a"), _texts(batch, "text_b"), strict=True):
                if key != last:
                    last, left = key, shingles(x)
                right = shingles(y)
                both = len(np.intersect1d(left, right, assume_unique=True))
                links.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), b], ["a", "b"]).filter(pa.array(links, pa.bool_()))

    texts = rows.where("id is not null").select(F.col("id").cast("long").alias("id"), "text")
    # Few texts stand on the left, each for many pairs; those on the right go straight to their pairs.
    wanted = sent_keys(pairs.select("a"))
    left = stored(rows_with(texts, wanted).dropDuplicates(["id"]), "pair-texts")
    wanted.destroy()
    wanted = sent_keys(pairs.select("b"))
    right = rows_with(texts, wanted)
    both = pairs.join(right.toDF("b", "text_b"), "b").join(left.toDF("a", "text_a"), "a")
    # A repeated row of an id on the right repeats its links.
    links = stored(map_batches(both.select("a", "b", "text_a", "text_b"), compare, "a long, b long").distinct(), "links")
    discard(left)
    wanted.destroy()
    return links


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, similarity from 85 %."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The row with the smallest id of each near-duplicate group (five words, 80 %), with all its columns.

    Rows with null or repeated ids are compared like all others.
    """
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = similar_groups(rows, "_row").join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(order).alias("first"))
    return keep_rows(rows, first.select("first._row"), "_row").drop("_row")
