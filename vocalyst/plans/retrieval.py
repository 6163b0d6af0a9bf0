"""Retrieval over feedback: searchable documents, embeddings, similarity search and clusters.

Feedback tables become numbered documents (``Kunde/Modul: ... | Feedback: ...``),
documents become vectors, and tables of chat questions are answered by exact or
approximate top-k search against the vector index. Near-identical feedback is
grouped by connected components of the similarity graph; topics come from
k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.operators import vector_index
from vocalyst.operators.components import connected_components
from vocalyst.operators.ordinal import with_ordinal
from vocalyst.operators.similarity import (
    DEFAULT_K,
    DEFAULT_THRESHOLD,
    HIT_SCHEMA,
    LANDMARKS,
    clustered_pairs,
    _hits_kernel,
    linked_groups,
    rank_hits,
    relevance_profile,
    search,
    pruned_similarity_edges,
)
from vocalyst.session import ship_package, work_dir
from vocalyst.sources.tables import read_table

CONTEXT_HEADER = "VERFÜGBARER KONTEXT (Auszüge aus den Daten):"
# Headers of exported feedback files and the columns they hold.
UPLOAD_HEADERS = {"Kunde": "customer", "Ordner / Modul": "module", "Original-Wortlaut (Freitext)": "text"}
EMBEDDING_DIM = 64
DEFAULT_TOPICS = 8


# --- documents -------------------------------------------------------------------------


def stack_by_name(*tables: DataFrame) -> DataFrame:
    """Stack tables by column name; a column another table lacks reads as ''; nulls read as ''.

    Adds ``_src`` (the table's position) so the original order can be restored.
    A table without ``row_no`` (a plain uploaded file) is numbered in read order
    by an id taken at the scan.
    """
    stacked = None
    for i, t in enumerate(tables):
        t = t.withColumnsRenamed({h: c for h, c in UPLOAD_HEADERS.items() if h in t.columns and c not in t.columns})
        if "row_no" not in t.columns:
            t = t.withColumn("row_no", F.monotonically_increasing_id())
        t = t.select(*[F.col(c).cast("string").alias(c) for c in t.columns if c != "row_no"],
                     F.col("row_no"), F.lit(i).alias("_src"))
        stacked = t if stacked is None else stacked.unionByName(t, allowMissingColumns=True)
    text_cols = [c for c in stacked.columns if c not in ("row_no", "_src")]
    return stacked.fillna("", subset=text_cols)


def documents(*tables: DataFrame) -> DataFrame:
    """Number the stacked rows 0.. in table order then row_no order, and render each as text.

    When no input has a ``text`` column, a document is the whole row as JSON.
    """
    stacked = stack_by_name(*tables)
    data_cols = [c for c in stacked.columns if c not in ("_src", "row_no")]
    has_text = "text" in stacked.columns
    for needed in ("customer", "module", "text"):
        if needed not in stacked.columns:
            stacked = stacked.withColumn(needed, F.lit(""))
    numbered = with_ordinal(stacked, ["_src", "row_no"], name="row_id", start=0)
    if has_text:
        content = F.concat(
            F.lit("Kunde/Modul: "), F.col("customer"), F.lit(" "), F.col("module"), F.lit(" | Feedback: "),
            F.col("text"),
        )
    else:
        content = F.to_json(F.struct(*data_cols))
    return numbered.select("row_id", content.alias("content"))


# --- embeddings ------------------------------------------------------------------------


def hashing_embedder(df: DataFrame, text_col: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Offline embedder: L2-normalised hashed term counts of the whole text (no chunking).

    A deterministic stand-in for a neural embedder; similar wording lands close.
    """
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim)
    norm = Normalizer(inputCol="_tf", outputCol="_vec", p=2.0)
    out = norm.transform(tf.transform(tokens.transform(df)))
    return out.withColumn("embedding", vector_to_array("_vec", "float32")).drop("_tok", "_tf", "_vec")


def shared_word_embedder(*texts: DataFrame, dim: int = 4 * EMBEDDING_DIM):
    """An offline embedder for short questions over short texts: only words that all ``texts`` use count.

    ``texts`` are tables of one text column. Words are cut to their first six letters, those below five letters
    are left out. A text without a shared word gets a direction of its own, so it is close to no other text.
    Returns ``embed(df, column)``.
    """
    def buckets(text: str) -> Column:
        words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) >= 5)
        return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(F.substring(w, 1, 6)), F.lit(dim)).cast("int")))

    used = [{r[0] for r in t.select(F.explode(buckets(t.columns[0]))).distinct().collect()} for t in texts]  # dim values at most
    shared = F.array(*[F.lit(b) for b in sorted(set.intersection(*used))]).cast("array<int>")

    def embed(df: DataFrame, column: str) -> DataFrame:
        own = F.array_intersect(buckets(column), shared)
        places = F.sequence(F.lit(0), F.lit(dim - 1))
        words = F.transform(places, lambda i: F.when(F.array_contains("_words", i), 1 / F.sqrt(F.size("_words"))).otherwise(0.0))
        alone = F.transform(places, lambda i: (F.pmod(F.xxhash64(F.col(column), i), F.lit(2)) * 2 - 1) / F.sqrt(F.lit(dim)))
        vector = F.when(F.size("_words") > 0, words).otherwise(alone).cast("array<float>")
        return df.withColumn("_words", own).withColumn("embedding", vector).drop("_words")

    return embed


def callable_embedder(df: DataFrame, text_col: str, factory, keep: list[str]) -> DataFrame:
    """Embeddings from a user factory returning ``list[str] -> list[list[float]]``, once per partition."""
    import pandas as pd
    from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

    ship_package(df.sparkSession)
    narrow = df.select(*keep, F.col(text_col).alias("_text"))
    schema = StructType([f for f in narrow.schema.fields if f.name in keep]
                        + [StructField("embedding", ArrayType(FloatType()))])

    def run(batches):
        model = factory()
        for pdf in batches:
            out = pdf[keep].copy()
            out["embedding"] = pd.Series(list(model(pdf["_text"].fillna("").tolist())), index=pdf.index)
            yield out

    return narrow.mapInPandas(run, schema)


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Store a vector index as Parquet and return it read back from storage."""
    index.write.mode("overwrite").parquet(path)
    return index.sparkSession.read.parquet(path)


# --- search ----------------------------------------------------------------------------


def _questions(df: DataFrame) -> DataFrame:
    return df.select("query_id", "embedding")


def _docs(df: DataFrame) -> DataFrame:
    return df.select("row_id", "embedding")


def prompts(questions: DataFrame, hits: DataFrame, docs: DataFrame, keys: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Per answerable question: its text, then its hits as numbered citations; ``keys`` identify a document."""
    cited = hits.join(docs.select(*keys, "content"), list(keys)).select(
        "query_id", "rank",
        F.concat(
            F.lit("[Fundstelle "), F.col("rank").cast("string"), F.lit(" - Zeile "), F.col("row_id").cast("string"),
            F.lit("]: "), F.col("content"), F.lit("\n"),
        ).alias("cite"),
    )
    # At most k hits per question, so each group is bounded.
    grouped = cited.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "cite"))).alias("c"), F.count(F.lit(1)).alias("n_hits")
    )
    return grouped.join(questions.select("query_id", "text"), "query_id").select(
        "query_id",
        F.concat(F.col("text"), F.lit("\n\n\n" + CONTEXT_HEADER + "\n"),
                 F.array_join(F.transform("c", lambda x: x["cite"]), "")).alias("prompt"),
        F.col("n_hits").cast("bigint").alias("n_hits"),
    )


def unanswered(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Questions without any hit, which are refused before reaching the chat model."""
    return questions.join(hits.select("query_id").distinct(), "query_id", "left_anti").select(
        "query_id", "conv_id", "text"
    )


def ivf_search(questions: DataFrame, docs: DataFrame, k: int = DEFAULT_K, threshold: float = DEFAULT_THRESHOLD,
               metric: str = "euclidean", clusters: int | None = None, probes: int = 8,
               docs_per_block: int = 20000, train_rows: int = 200_000, seed: int = 7) -> DataFrame:
    """Approximate top-k with an inverted-file index.

    k-means centroids (fitted on a bounded sample) partition the documents; each
    question is compared only with documents of its ``probes`` nearest clusters
    among those that can hold a hit at all. Large clusters are split into blocks
    of at most ``docs_per_block`` documents, so a hot topic spreads over several
    tasks. Relevance values of returned pairs are exact.
    """
    kernel = _hits_kernel(k, threshold, metric)
    partial = clustered_pairs(
        questions.select("query_id", "embedding"), docs.select("row_id", "embedding"), kernel, HIT_SCHEMA,
        threshold, metric, clusters=clusters, docs_per_block=docs_per_block, train_rows=train_rows, seed=seed,
        probes=probes,
    )
    return rank_hits(partial, k)

def topic_model(vectors: DataFrame, k: int = DEFAULT_TOPICS, seed: int = 7, train_rows: int = 200_000):
    """Fitted k-means model of the feedback vectors (MLlib, distributed Lloyd iterations).

    Beyond ``train_rows`` vectors the centres are fitted on a random sample of
    about that size, so the iterations read a bounded set; :func:`topics` then
    assigns every vector in one pass.
    """
    n = vectors.count()
    fraction = min(1.0, train_rows / max(n, 1))
    training = vectors.sample(fraction=fraction, seed=seed) if fraction < 1.0 else vectors
    feats = training.select(array_to_vector("embedding").alias("features"))
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic", maxIter=30).fit(feats)


def topics(vectors: DataFrame, k: int = DEFAULT_TOPICS, seed: int = 7, model=None) -> DataFrame:
    """k-means topics of the feedback vectors: row_id, topic (nearest centre) and topic size."""
    model = model or topic_model(vectors, k, seed)
    feats = vectors.select("row_id", array_to_vector("embedding").alias("features"))
    assigned = model.transform(feats).select("row_id", F.col("topic").cast("bigint").alias("topic"))
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_size"))
    # One row per topic: k rows.
    return assigned.join(F.broadcast(sizes), "topic").select("row_id", "topic", "topic_size")


# --- jobs over a folder of input tables ------------------------------------------------


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feedback_vectors")


def _chat_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_questions")


def feedback_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog and ticket extracts as numbered searchable documents."""
    return documents(read_table(spark, tables_dir, "backlog_items"), read_table(spark, tables_dir, "ticket_extracts"))


def embed_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every feedback document whole and store the vectors as the search index."""
    docs = feedback_documents(spark, tables_dir)
    index = hashing_embedder(docs, "content").select("row_id", "content", "embedding")
    return write_index(index, work_dir(spark, "feedback-index"))


def feedback_index_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search index after it is brought in line with the published feedback.

    ``stored_row_id`` names the stored vector a document took over; it is null where the text was new.
    """
    stored, path = _vectors(spark, tables_dir), work_dir(spark, "feedback-index")
    vector_index.create_index(stored, path)
    vector_index.refresh_index(feedback_documents(spark, tables_dir), path, hashing_embedder)
    origin = stored.groupBy("content").agg(F.min("row_id").alias("stored_row_id"))
    return vector_index.indexed_documents(spark, path).join(origin, "content", "left").select(
        "row_id", "content", "stored_row_id", "embedding")


def similarity_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chat question, up to 12 feedback documents with relevance at least 0.42."""
    return search(_questions(_chat_questions(spark, tables_dir)), _docs(_vectors(spark, tables_dir)))


def similarity_search_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same top-12 retrieval with cosine similarity."""
    return search(_questions(_chat_questions(spark, tables_dir)), _docs(_vectors(spark, tables_dir)), metric="cosine")


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions without a relevant enough document, refused before the chat model."""
    questions = _chat_questions(spark, tables_dir)
    # One hit is enough to know that a question can be answered.
    return unanswered(questions, search(_questions(questions), _docs(_vectors(spark, tables_dir)), k=1))


def retrieval_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answerable question, the prompt with its hits as numbered citations."""
    questions = _chat_questions(spark, tables_dir)
    vectors = _vectors(spark, tables_dir)
    return prompts(questions, search(_questions(questions), _docs(vectors)), vectors)


def question_relevance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, documents above the threshold and the best match, for tuning retrieval."""
    return relevance_profile(_questions(_chat_questions(spark, tables_dir)), _docs(_vectors(spark, tables_dir)))


def approx_similarity_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-12 retrieval through an inverted-file index for very large tables."""
    return ivf_search(_questions(_chat_questions(spark, tables_dir)), _docs(_vectors(spark, tables_dir)))


def near_duplicate_groups(vectors: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                          all_pairs_limit: int = LANDMARKS, probes: int | None = None) -> DataFrame:
    """Connected components of the graph linking documents with relevance >= threshold.

    The groups are exact. Up to ``all_pairs_limit`` documents (at least 1,000) all pairs are compared at once; beyond
    it documents of one large group are not compared with each other (see :func:`linked_groups`).
    ``probes`` switches to the approximate graph: each document is compared with
    its nearest ``probes`` clusters only (links can be missed, never invented).
    """
    docs = vectors.select("row_id", "embedding")
    if probes is not None:
        return connected_components(docs.select("row_id"), pruned_similarity_edges(docs, threshold, probes=probes))
    return linked_groups(docs, threshold, landmarks=max(1000, all_pairs_limit))


def similar_feedback_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical feedback (connected by relevance at least 0.42)."""
    return near_duplicate_groups(_vectors(spark, tables_dir))


def similar_feedback_groups_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate feedback groups from the nearest clusters only: links can be missed, never invented."""
    return near_duplicate_groups(_vectors(spark, tables_dir), probes=16)


def topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means topics of the feedback vectors."""
    return topics(_vectors(spark, tables_dir))
