"""Ticket extracts to the top-5 epic report, and the scheduled feedback refresh.

Map-reduce summarisation: the non-null extract texts, in file order, are cut
into batches of 50; each batch is summarised into its most frequent problems;
the batch summaries are merged level by level (bounded fan-in) into five epics;
the report opens with the number of tickets and is stored in the report store.

The offline backend summarises without a model: the theme of a text is its
first two words (article and subject, e.g. ``Das Kartenmodul``), and the merge
adds up mentions per theme. A callable backend receives the same batches and
notes as prompts.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.functions.text import CATEGORIES
from vocalyst.operators.inference import Backend, CallableBackend, OfflineBackend, call_model
from vocalyst.operators.ordinal import with_ordinal
from vocalyst.operators.tree_reduce import tree_reduce
from vocalyst.plans.survey import backlog_from, write_backlog
from vocalyst.plans.tickets import EXTRACT_HEADERS, extracts_from, write_extracts
from vocalyst.session import work_dir
from vocalyst.sources.csv import read_csv_lenient
from vocalyst.sources.publish import publish_path
from vocalyst.sources.reports import store_reports
from vocalyst.sources.tables import read_table

BATCH_SIZE = 50
REPORT_FAN_IN = 50
TREE_FAN_IN = 8
EPICS = 5
PROBLEMS_PER_BATCH = 5
HOLDOUT_MODULUS = 5

# Instruction for one batch when a real model is used.
BATCH_PROMPT = (
    "Jede Zeile mit einem Spiegelstrich ist eine Kundenmeldung. Zähle, welche Ursachen mehrfach auftreten. "
    "Gib höchstens fünf Zeilen aus, häufigste zuerst, im Muster: - [Thema] - Begründung\n\n"
)
# Instruction for merging notes when a real model is used; {total} is the ticket count.
REDUCE_PROMPT = (
    "Analysiert wurden {total} Tickets. Wiederhole diesen Satz als erste Zeile.\n"
    "Fasse danach die folgenden Themenlisten zu einer Rangliste mit fünf Einträgen zusammen; "
    "gleichbedeutende Themen zählen gemeinsam.\n\n"
)
REPORT_TITLE = "# Top-5 Epics"

THEME = r"^(\S+\s+\S+)"
REASON = r"^\S+\s+\S+\s+([^.!?]*)"


# --- batches ---------------------------------------------------------------------------


def numbered_texts(extracts: DataFrame) -> DataFrame:
    """Non-null extract texts numbered 0.. in row order, with their batch start (1, 51, ...)."""
    texts = extracts.where(F.col("text").isNotNull()).select("row_no", "text")
    numbered = with_ordinal(texts, ["row_no"], name="i", start=0)
    start = (F.floor(F.col("i") / BATCH_SIZE) * BATCH_SIZE + 1).cast("bigint")
    return numbered.withColumn("batch_start", start)


def batches(extracts: DataFrame) -> DataFrame:
    """One row per batch: first row number, text count and the texts as ``- text`` lines."""
    lines = numbered_texts(extracts)
    # A batch holds at most BATCH_SIZE texts.
    grouped = lines.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("n_texts"), F.array_sort(F.collect_list(F.struct("i", "text"))).alias("t")
    )
    return grouped.select(
        "batch_start", F.col("n_texts").cast("bigint"),
        F.array_join(F.transform("t", lambda x: F.concat(F.lit("- "), x["text"])), "\n").alias("batch_text"),
    )


def totals(extracts: DataFrame) -> DataFrame:
    """Tickets loaded (null texts included), texts analysed and batches formed."""
    return extracts.agg(
        F.count(F.lit(1)).alias("n_tickets"), F.count("text").alias("n_analyzed")
    ).select(
        F.col("n_tickets").cast("bigint"), F.col("n_analyzed").cast("bigint"),
        F.ceil(F.col("n_analyzed") / BATCH_SIZE).cast("bigint").alias("n_batches"),
    )


# --- offline summaries -------------------------------------------------------------------


def batch_themes(extracts: DataFrame, keep: int | None = None) -> DataFrame:
    """Per batch: its themes (the ``keep`` most frequent, or all) with mention counts and a sample reason."""
    lines = numbered_texts(extracts)
    themed = lines.select(
        "batch_start", F.regexp_extract("text", THEME, 1).alias("theme"),
        F.regexp_extract("text", REASON, 1).alias("reason"),
    ).where(F.col("theme") != "")
    counted = themed.groupBy("batch_start", "theme").agg(
        F.count(F.lit(1)).alias("mentions"), F.min("reason").alias("reason")
    )
    if keep is None:
        return counted
    w = Window.partitionBy("batch_start").orderBy(F.col("mentions").desc(), "theme")
    return counted.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= keep).drop("pos")


def render_themes(themed: DataFrame, key: str) -> DataFrame:
    """``- [theme] - reason (n Nennungen)`` lines per ``key``, most frequent first."""
    line = F.concat(F.lit("- ["), F.col("theme"), F.lit("] - "), F.col("reason"),
                    F.lit(" ("), F.col("mentions").cast("string"), F.lit(" Nennungen)"))
    return themed.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("mentions")).alias("m"), F.col("theme").alias("t"),
                                             line.alias("line")))).alias("l")
    ).select(key, F.array_join(F.transform("l", lambda x: x["line"]), "\n").alias("summary"))


def summaries(extracts: DataFrame, backend: Backend = OfflineBackend()) -> DataFrame:
    """Per batch: a summary of its most frequent problems (``reply``) or the call's error."""
    b = batches(extracts)
    if isinstance(backend, OfflineBackend):
        rendered = render_themes(batch_themes(extracts, PROBLEMS_PER_BATCH), "batch_start")
        return b.join(rendered, "batch_start", "left").select(
            "batch_start", "n_texts", F.coalesce("summary", F.lit("")).alias("summary"),
            F.lit(None).cast("string").alias("error"),
        )
    out = call_model(b, F.concat(F.lit(BATCH_PROMPT), F.col("batch_text")), ["batch_start", "n_texts"], backend,
                     F.lit(None))
    return out.select("batch_start", "n_texts", F.col("reply").alias("summary"), "error")


def notes(batch_summaries: DataFrame, fan_in: int = REPORT_FAN_IN) -> DataFrame:
    """Successful summaries in order, each under ``--- Batch <start> ---``, joined per group of
    ``fan_in`` batches (one group, the whole input of the final reduce, up to 2,500 texts)."""
    ok = batch_summaries.where(F.col("error").isNull() & F.col("summary").isNotNull())
    block = F.concat(F.lit("\n--- Batch "), F.col("batch_start").cast("string"), F.lit(" ---\n"), F.col("summary"),
                     F.lit("\n"))
    group = F.floor((F.col("batch_start") - 1) / (BATCH_SIZE * fan_in)).cast("bigint")
    grouped = ok.select(group.alias("group"), "batch_start", block.alias("b")).groupBy("group").agg(
        F.min("batch_start").alias("first_batch"), F.count(F.lit(1)).alias("n_batches"),
        F.array_sort(F.collect_list(F.struct("batch_start", "b"))).alias("bs"),
    )
    return grouped.select(
        "group", "first_batch", F.col("n_batches").cast("bigint"),
        F.array_join(F.transform("bs", lambda x: x["b"]), "").alias("notes"),
    )


def _merge_themes(rows: DataFrame) -> DataFrame:
    """Sum the mentions per theme; none is dropped on the way, so the root has the true counts."""
    return rows.groupBy("node", "theme").agg(F.sum("mentions").alias("mentions"), F.min("reason").alias("reason"))


def epic_tree(extracts: DataFrame, fan_in: int = TREE_FAN_IN, keep: int = EPICS,
              n_batches: int | None = None) -> tuple[DataFrame, int]:
    """Offline reduce of the batch themes to the top ``keep`` themes; returns (epics, levels)."""
    themed = batch_themes(extracts)
    nodes = themed.select(((F.col("batch_start") - 1) / BATCH_SIZE).cast("bigint").alias("node"),
                          "theme", "mentions", "reason")
    if n_batches is None:
        n_batches = totals(extracts).first()["n_batches"]
    root, levels = tree_reduce(nodes, max(int(n_batches), 1), _merge_themes, fan_in)
    top = Window.partitionBy("node").orderBy(F.col("mentions").desc(), "theme")
    return root.withColumn("pos", F.row_number().over(top)).where(F.col("pos") <= keep).drop("pos"), levels


def _merge_notes(backend: CallableBackend, total: int):
    def merge(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("child", "note"))).alias("c"))
        text = F.array_join(F.transform("c", lambda x: x["note"]), "\n")
        prompt = F.concat(F.lit(REDUCE_PROMPT.format(total=total)), text)
        out = call_model(grouped, prompt, ["node"], backend, F.lit(None))
        # A failed call is left out of the next level; if the last one fails there is no report.
        return out.where("reply is not null").select("node", F.col("node").alias("child"), F.col("reply").alias("note"))

    return merge


def report_markdown(epics: DataFrame, n_tickets: int) -> DataFrame:
    """The offline report: ticket total, title, then the epics with mentions and reason."""
    ranked = epics.withColumn(
        "rank", F.row_number().over(Window.partitionBy("node").orderBy(F.col("mentions").desc(), "theme"))
    )
    line = F.concat(F.lit("## "), F.col("rank").cast("string"), F.lit(". "), F.col("theme"), F.lit("\n"),
                    F.col("reason"), F.lit(" ("), F.col("mentions").cast("string"), F.lit(" Nennungen)"))
    head = f"Analysiert wurden {n_tickets} Tickets.\n\n{REPORT_TITLE}\n"
    return ranked.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("l")))).alias("ls")).select(
        F.concat(F.lit(head), F.array_join(F.transform("ls", lambda x: x["l"]), "\n")).alias("markdown")
    )


def build_epic_report(extracts: DataFrame, backend: Backend = OfflineBackend(),
                      fan_in: int = REPORT_FAN_IN) -> tuple[DataFrame, int]:
    """Markdown of the top-5 epic report (no row if the last model call failed) and the number of reduce levels."""
    counts = totals(extracts).first()
    n_tickets, n_batches = counts["n_tickets"], counts["n_batches"]
    if isinstance(backend, OfflineBackend):
        root, levels = epic_tree(extracts, fan_in=fan_in, n_batches=n_batches)
        return report_markdown(root, n_tickets), levels
    s = summaries(extracts, backend).where(F.col("error").isNull())
    nodes = s.select(((F.col("batch_start") - 1) / BATCH_SIZE).cast("bigint").alias("node"),
                     ((F.col("batch_start") - 1) / BATCH_SIZE).cast("bigint").alias("child"),
                     F.concat(F.lit("--- Batch "), F.col("batch_start").cast("string"), F.lit(" ---\n"),
                              F.col("summary")).alias("note"))
    root, levels = tree_reduce(nodes, max(int(n_batches), 1), _merge_notes(backend, n_tickets), fan_in)
    return root.select(F.col("note").alias("markdown")), levels


# --- classifier ------------------------------------------------------------------------


def category_model(labelled: DataFrame) -> PipelineModel:
    """Bag-of-words multinomial Naive Bayes from text to category.

    Training is one pass of counting over the labelled rows (term counts per
    category, combined like an aggregate), so it grows linearly with the data;
    an iterative classifier would read the training set once per iteration.
    """
    stages = [
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    model = Pipeline(stages=stages).fit(labelled)
    labels = model.stages[0].labels
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    ])


def labelled_rows(backlog: DataFrame) -> DataFrame:
    """Backlog rows with text and one of the four categories, as training and test examples."""
    return backlog.where(F.col("text").isNotNull() & F.col("category").isin(*CATEGORIES)).select(
        "row_no", "text", "category"
    )


def classify_holdout(backlog: DataFrame, model_path: str) -> DataFrame:
    """Train on rows with row_no % 5 != 0, store the model, predict the held-out rows."""
    rows = labelled_rows(backlog)
    held = F.pmod(F.col("row_no"), F.lit(HOLDOUT_MODULUS)) == 0
    model = category_model(rows.where(~held))
    model.write().overwrite().save(model_path)
    stored = PipelineModel.load(model_path)
    return stored.transform(rows.where(held)).select("row_no", "predicted")


# --- jobs over a folder of input tables ------------------------------------------------


def _extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_extracts")


def extract_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null ticket extract texts in file order, cut into batches of 50."""
    return batches(_extracts(spark, tables_dir))


def report_ticket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals the theme report states: tickets, texts analysed, batches."""
    return totals(_extracts(spark, tables_dir))


def batch_summaries(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Per batch of 50 extracts, its most frequent problems."""
    return summaries(_extracts(spark, tables_dir), backend)


def batch_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful batch summaries in order under batch headers, the input of the final reduce."""
    return notes(summaries(_extracts(spark, tables_dir)))


def epic_reduce_tree(spark: SparkSession, tables_dir: str, fan_in: int = TREE_FAN_IN) -> DataFrame:
    """The top epics after merging batch themes level by level with bounded fan-in."""
    root, levels = epic_tree(_extracts(spark, tables_dir), fan_in=fan_in)
    w = Window.partitionBy("node").orderBy(F.col("mentions").desc(), "theme")
    return root.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "theme", "mentions", "reason",
        F.lit(levels).cast("bigint").alias("levels"),
    )


def epic_report(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Build the epic report from the ticket extracts and store it in a report store."""
    markdown, _ = build_epic_report(_extracts(spark, tables_dir), backend)
    return store_reports(spark, work_dir(spark, "report-store"), "epics", markdown)


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the feedback category from backlog texts; predictions for held-out rows."""
    return classify_holdout(read_table(spark, tables_dir, "backlog_items"),
                            work_dir(spark, "models") + "/category_classifier")


def refresh(spark: SparkSession, rows: DataFrame, files: DataFrame, replies: DataFrame, out_dir: str) -> DataFrame:
    """Run the feedback jobs in order and report what each wrote.

    1. survey backlog and ticket extraction, each written as CSV;
    2. the theme report from the extracts this run wrote, stored in the report store;
    3. publication of the backlog this run wrote (an empty backlog is not published).
    """
    backlog_path, extracts_path = f"{out_dir}/backlog_csv", f"{out_dir}/extracts_csv"
    wrote_backlog = write_backlog(backlog_from(rows, replies), backlog_path)
    wrote_extracts = write_extracts(extracts_from(files, replies), extracts_path)
    n_backlog = read_csv_lenient(spark, backlog_path).count() if wrote_backlog else 0
    n_extracts = 0
    if wrote_extracts:
        written = read_csv_lenient(spark, extracts_path)
        n_extracts = written.count()
        inv = {h: c for c, h in EXTRACT_HEADERS.items()}
        extracts = written.select(*[F.col(f"`{h}`").alias(c) for h, c in inv.items()]).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        markdown, _ = build_epic_report(extracts)
        store_reports(spark, f"{out_dir}/reports", "epics", markdown)
    n_published = 0
    if n_backlog > 0:
        published = read_csv_lenient(spark, backlog_path)
        n_published = publish_path(published, f"{out_dir}/warehouse/backlog")
    return spark.createDataFrame(
        [(n_backlog, n_extracts, math.ceil(n_extracts / BATCH_SIZE), n_published)],
        "n_backlog bigint, n_extracts bigint, n_batches bigint, n_published bigint",
    )


def feedback_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled feedback run: extract, summarise, publish; reports what each step wrote."""
    return refresh(
        spark, read_table(spark, tables_dir, "survey_rows"), read_table(spark, tables_dir, "ticket_files"),
        read_table(spark, tables_dir, "model_replies"), work_dir(spark, "feedback-refresh"),
    )

