"""Chat over feedback and over stored reports.

Conversations are tables of turns. The model input of a conversation is its
system message and all earlier turns in turn order; retrieval-backed answers
add the question's hits as numbered citations and are refused when nothing is
relevant enough; report chats put the whole report in front of the question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.operators.inference import Backend, OfflineBackend, call_model
from vocalyst.operators.joins import broadcast_if_small
from vocalyst.operators.similarity import search
from vocalyst.plans.retrieval import CONTEXT_HEADER, prompts
from vocalyst.session import materialize
from vocalyst.sources.tables import read_table

VISIBLE_ROLES = ("user", "assistant")

# Reply given instead of a model call when no document is relevant enough.
REFUSAL = "Dazu finde ich in den vorliegenden Daten keine ausreichend passende Stelle."

# Stands below a question as long as no document has been indexed.
NO_INDEX_NOTICE = "(HINWEIS: Index-Button wurde noch nicht geklickt)."

# Offline answer as long as no document has been indexed.
NO_INDEX_ANSWER = "Es ist noch kein Dokument durchsuchbar, daher kann ich nur allgemein antworten."

# System instruction for answers from retrieved feedback.
QA_SYSTEM_PROMPT = (
    "Du beantwortest Fragen zu Kundenfeedback ausschließlich anhand der mitgelieferten Fundstellen. "
    "Nenne die Fundstellen, auf die du dich stützt. Steht die Antwort nicht im Kontext, sage das."
)

# Offline answer when no report line shares a word with the question.
NO_REPORT_MATCH = "Dazu enthält der Bericht keine Aussage."

# Answer when the report a conversation is about is not stored.
NO_REPORT = "Kein Report gefunden."

# System instruction for follow-up questions about a stored report.
REPORT_SYSTEM_PROMPT = (
    "Du beantwortest Rückfragen zu dem folgenden Analysebericht. Stütze dich nur auf den Bericht.\n\n"
)


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn); a turn logged twice is a copy."""
    return turns.dropDuplicates(["conv_id", "turn"])


def histories(turns: DataFrame) -> DataFrame:
    """Per conversation: messages ordered by turn (not by send time), untrimmed."""
    msgs = distinct_turns(turns).select("conv_id", F.struct("turn", "role", "text").alias("m"))
    return msgs.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("messages")).select(
        "conv_id", "messages", F.size("messages").cast("bigint").alias("n_turns")
    )


def visible(turns: DataFrame, marker: str = CONTEXT_HEADER) -> DataFrame:
    """User and assistant turns, without user turns that carry retrieved context."""
    role, text = F.col("role"), F.col("text")
    return distinct_turns(turns).where(
        role.isin(*VISIBLE_ROLES) & ~((role == "user") & text.contains(marker))
    ).select("conv_id", "turn", "role", "text")


def render_messages(messages: Column) -> Column:
    """A message array as ``role: text`` blocks, in order."""
    return F.array_join(F.transform(messages, lambda m: F.concat(m["role"], F.lit(": "), m["text"])), "\n\n")


def _words(c: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 2))


def without_index(text: Column) -> Column:
    """The prompt of a question that is asked before any document is indexed."""
    return F.concat(text, F.lit("\n\n\n" + NO_INDEX_NOTICE + "\n"))


def best_quote(row_id: Column, content: Column) -> Column:
    """The offline answer: the best hit, quoted."""
    return F.concat(F.lit("Laut Fundstelle 1 (Zeile "), row_id.cast("string"), F.lit("): "), content)


def model_input(messages: Column, prompt: Column) -> Column:
    """The whole input of an answer: instruction, conversation so far, question with its context."""
    return F.concat(F.lit("system: " + QA_SYSTEM_PROMPT + "\n\n"), F.coalesce(render_messages(messages), F.lit("")),
                    F.lit("\n\nuser: "), prompt)


def qa_answers(questions: DataFrame, vectors: DataFrame, turns: DataFrame,
               backend: Backend = OfflineBackend()) -> DataFrame:
    """Grounded answers: retrieve, build the prompt with the conversation so far, answer or refuse.

    Questions without hits are refused without a model call. As long as there are no documents at all,
    the model answers with a notice instead. The offline backend answers by quoting the best hit.
    """
    if vectors.isEmpty():
        asked = questions.join(histories(turns), "conv_id", "left").withColumn("n_hits", F.lit(0).cast("bigint"))
        return call_model(asked, model_input(F.col("messages"), without_index(F.col("text"))),
                          ["query_id", "conv_id", "n_hits"], backend, F.lit(NO_INDEX_ANSWER)).select(
            "query_id", "conv_id", "n_hits", F.lit(False).alias("refused"), F.col("reply").alias("answer"), "error")
    # At most 12 hits per question, read by three branches below: computed once.
    hits = materialize(search(questions.select("query_id", "embedding"), vectors.select("row_id", "embedding")))
    asked = prompts(questions, hits, vectors)
    history = histories(turns)
    top = hits.where(F.col("rank") == 1).join(vectors.select("row_id", "content"), "row_id").select(
        "query_id", best_quote(F.col("row_id"), F.col("content")).alias("quote")
    )
    answerable = (
        questions.select("query_id", "conv_id")
        .join(asked, "query_id")
        .join(history, "conv_id", "left")
        .join(top, "query_id", "left")
    )
    answered = call_model(
        answerable.select("query_id", "conv_id", "n_hits", "messages", "prompt", "quote"),
        model_input(F.col("messages"), F.col("prompt")), ["query_id", "conv_id", "n_hits"], backend, F.col("quote"),
    ).select("query_id", "conv_id", "n_hits", F.lit(False).alias("refused"), "reply", "error")
    refused = questions.join(hits.select("query_id").distinct(), "query_id", "left_anti").select(
        "query_id", "conv_id", F.lit(0).cast("bigint").alias("n_hits"), F.lit(True).alias("refused"),
        F.lit(REFUSAL).alias("reply"), F.lit(None).cast("string").alias("error"),
    )
    return answered.unionByName(refused).withColumnRenamed("reply", "answer")


def report_answers(turns: DataFrame, reports: DataFrame, backend: Backend = OfflineBackend()) -> DataFrame:
    """Answers to each user turn of a report conversation, with the whole report as context.

    The offline backend answers with the report line (headings aside) sharing
    most words with the question, the first such line on ties, or says that the
    report does not cover it.
    """
    convo = distinct_turns(turns).where(F.col("report_id").isNotNull())
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    with_history = convo.withColumn(
        "earlier", F.collect_list(F.struct("turn", "role", "text")).over(w)
    ).where(F.col("role") == "user")
    # Reports are a small store; the size is checked before broadcasting.
    report_text = broadcast_if_small(reports.select("report_id", "markdown"))
    lines = reports.select("report_id", F.posexplode(F.split("markdown", "\n")).alias("pos", "line")).where(
        (F.trim("line") != "") & ~F.trim("line").startswith("#")
    ).select("report_id", "pos", "line", _words(F.col("line")).alias("lw"))
    scored = with_history.select("conv_id", "turn", "report_id", "text", _words(F.col("text")).alias("qw")).join(
        broadcast_if_small(lines), "report_id"
    ).select(
        "conv_id", "turn", "report_id", "line", "pos",
        F.size(F.array_intersect("qw", "lw")).alias("overlap"),
    )
    best = scored.where(F.col("overlap") > 0).groupBy("conv_id", "turn").agg(
        F.max_by("line", F.struct("overlap", (-F.col("pos")).alias("p"))).alias("best_line")
    )
    base = with_history.join(report_text, "report_id").join(best, ["conv_id", "turn"], "left")
    prompt = F.concat(
        F.lit("system: " + REPORT_SYSTEM_PROMPT), F.col("markdown"), F.lit("\n\n"),
        render_messages(F.array_sort(F.col("earlier"))), F.lit("\n\nuser: "), F.col("text"),
    )
    answered = call_model(
        base.select("conv_id", "turn", "report_id", "text", "markdown", "earlier", "best_line"),
        prompt, ["conv_id", "turn", "report_id", "text"], backend,
        F.coalesce(F.col("best_line"), F.lit(NO_REPORT_MATCH)),
    )
    return answered.select(
        "conv_id", "turn", "report_id", F.col("text").alias("question"), F.col("reply").alias("answer"), "error"
    )


def quoted_answers(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Per user turn about a report, the report line that shares most distinct words with it, the first on ties.

    Questions and lines meet at their common words, so lines without one are never compared.
    """
    def words(text: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
        return F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")

    asked = distinct_turns(turns.where((F.col("role") == "user") & F.col("report_id").isNotNull()))
    lines = reports.select("report_id", F.posexplode(F.split("markdown", "\n")).alias("pos", "line"))
    shared = (
        asked.select("conv_id", "turn", "report_id", words("text"))
        .join(lines.select("report_id", "pos", words("line")), ["report_id", "word"])
        .groupBy("conv_id", "turn", "report_id", "pos").agg(F.count(F.lit(1)).alias("n_shared"))
        .groupBy("conv_id", "turn", "report_id").agg(F.max(F.struct("n_shared", (-F.col("pos")).alias("up"))).alias("best"))
        .select("conv_id", "turn", "report_id", "best.n_shared", (-F.col("best.up")).alias("pos"))
        .join(lines, ["report_id", "pos"]).select("conv_id", "turn", "n_shared", "line")
    )
    known = reports.select("report_id", F.lit(True).alias("known"))
    return (
        asked.select("conv_id", "turn", "report_id").join(known, "report_id", "left")
        .join(shared, ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "report_id",
                F.when(F.col("known").isNull(), F.lit(NO_REPORT)).otherwise(F.col("line")).alias("answer"),
                F.coalesce("n_shared", F.lit(0)).alias("n_shared"))
    )


# --- jobs over a folder of input tables ------------------------------------------------


def conversation_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation, the ordered messages that form the model's input."""
    return histories(read_table(spark, tables_dir, "chat_turns"))


def visible_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transcript a user sees: user and assistant turns without retrieved context."""
    return visible(read_table(spark, tables_dir, "chat_turns"))


def feedback_qa_answers(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Grounded answers to chat questions from retrieved feedback, refusals without hits."""
    return qa_answers(
        read_table(spark, tables_dir, "chat_questions"), read_table(spark, tables_dir, "feedback_vectors"),
        read_table(spark, tables_dir, "chat_turns"), backend,
    )


def report_chat_answers(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Answers to follow-up questions about a stored report, with the report as context."""
    return report_answers(read_table(spark, tables_dir, "chat_turns"), read_table(spark, tables_dir, "reports"), backend)


def report_chat_answers_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to questions about a stored report without a language model, quoted from the report."""
    return quoted_answers(read_table(spark, tables_dir, "chat_turns"), read_table(spark, tables_dir, "reports"))


def answers_from_tables(tables: list[DataFrame], questions: DataFrame, turns: DataFrame | None = None,
                        backend: Backend = OfflineBackend(), embed=None) -> DataFrame:
    """Uploaded tables and plain-text questions to grounded answers.

    The tables are stacked by column name and rendered as numbered documents;
    documents and questions are embedded by the same embedder (the offline
    hashing embedder unless ``embed(df, text_col)`` is given) and answered by
    :func:`qa_answers`. ``questions`` has ``query_id``, ``conv_id`` and ``text``.
    """
    from vocalyst.plans.retrieval import documents, hashing_embedder

    embed = embed or hashing_embedder
    docs = materialize(embed(documents(*tables), "content").select("row_id", "content", "embedding"))
    asked = materialize(embed(questions.select("query_id", "conv_id", "text"), "text"))
    if turns is None:
        turns = questions.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string")
    return qa_answers(asked, docs, turns, backend)
