"""Survey exports to the classified feedback backlog.

Lines arrive as ``(source_file, line_no, form, fields)``; line 1 of each file is
its header. The backlog job keeps the answers worth classifying, redacts
personal data *before* any model sees the text, attaches the stored model reply
of each line and keeps the replies that parse as relevant.

All stages are narrow, JVM-side expressions except the de-duplication of
repeated lines (one shuffle on the line key) and the join with the reply table
(one shuffle on the request key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.functions.calendar import utc_week_start
from vocalyst.functions.text import (
    has_email,
    has_iban,
    has_phone,
    is_trivial_feedback,
    reply_category,
    reply_is_kept,
    reply_text,
    scrub_pii,
    ustrip,
)
from vocalyst.operators.inference import Backend, OfflineBackend, call_model, store_replies
from vocalyst.session import materialize, output_dir
from vocalyst.sources.csv import write_csv
from vocalyst.sources.large_csv import read_records
from vocalyst.sources.publish import publish_path
from vocalyst.sources.tables import read_table

# Field positions (0-based) and source labels of the two export forms.
FORM_LAYOUT = {
    "A": {"customer": 0, "text": 3, "source": "Kundenumfrage (A)"},
    "B": {"customer": 1, "text": 16, "source": "NPS Umfrage (B)"},
}
SURVEY_TASK = "survey"

# Backlog CSV headers, in order.
BACKLOG_HEADERS = {
    "customer": "Kunde",
    "category": "Kategorie",
    "text": "Original-Wortlaut (Freitext)",
    "source": "Quelle",
}

# Instruction sent with each survey answer when a real model is used.
CLASSIFY_PROMPT = (
    "Du bewertest eine Antwort aus einer Kundenumfrage zu unserer Software.\n"
    "Wenn sie keinen verwertbaren Inhalt hat, antworte nur mit: IRRELEVANT\n"
    "Sonst wähle genau eine Kategorie aus Bug/Performance, Usability, Feature-Wunsch, "
    "Service/Schulung und fasse das Anliegen in einem Satz zusammen.\n"
    "Antwortformat: KATEGORIE: <Kategorie> | TEXT: <ein Satz>\n\n"
    "Antwort des Kunden:\n"
)

# Offline classifier: keyword patterns per category, tested in this order.
OFFLINE_CATEGORY_PATTERNS = (
    ("Bug/Performance", r"(?iu)fehler|absturz|stürzt|langsam|hängt|lädt nicht|verliert|falsche|bug|timeout"),
    ("Usability", r"(?iu)umständlich|verschachtelt|unübersichtlich|klicks|schwer zu finden|kaum bedienbar|"
                  r"gewöhnungsbedürftig|bedien"),
    ("Service/Schulung", r"(?iu)schulung|support|handbuch|hotline|beratung|service|erklär"),
    ("Feature-Wunsch", r"(?iu)wünsch|wäre schön|fehlt|anbieten|export|möglichkeit|bitte"),
)
FIRST_SENTENCE = r"^(.*?[.!?])(?:\s|$)"


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated lines are copies."""
    return rows.dropDuplicates(["source_file", "line_no"])


def header_widths(rows: DataFrame) -> DataFrame:
    """Field count of each file's header line (line 1)."""
    return (
        rows.where(F.col("line_no") == 1)
        .groupBy("source_file")
        .agg(F.max(F.size("fields")).cast("bigint").alias("width"))
    )


def lenient_lines(rows: DataFrame) -> DataFrame:
    """Data lines padded with nulls to the header width; longer lines are skipped."""
    data = distinct_lines(rows.where(F.col("line_no") >= 2)).select("source_file", "line_no", "fields")
    joined = data.join(header_widths(rows), "source_file")
    padded = F.transform(
        F.sequence(F.lit(0), F.col("width").cast("int") - 1),
        lambda i: F.nullif(F.get(F.col("fields"), i), F.lit("")),
    )
    return joined.where(F.size("fields") <= F.col("width")).select(
        "source_file", "line_no",
        F.when(F.col("width") > 0, padded).otherwise(F.array().cast("array<string>")).alias("values"),
    )


def strict_check(rows: DataFrame) -> DataFrame:
    """Per file with a header: width, line counts, over-long and short lines, readability."""
    data = distinct_lines(rows.where(F.col("line_no") >= 2)).select("source_file", F.size("fields").alias("n"))
    widths = header_widths(rows)
    stats = data.join(widths, "source_file").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n") > F.col("width"), 1)).alias("n_overlong"),
        F.count(F.when(F.col("n") < F.col("width"), 1)).alias("n_short"),
    )
    return widths.join(stats, "source_file", "left").select(
        "source_file", "width",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_overlong", F.lit(0)).cast("bigint").alias("n_overlong"),
        F.coalesce("n_short", F.lit(0)).cast("bigint").alias("n_short"),
        (F.coalesce("n_overlong", F.lit(0)) == 0).alias("readable"),
    )


def _by_form(key: str) -> Column:
    expr = None
    for form, layout in FORM_LAYOUT.items():
        value = F.lit(layout[key])
        expr = F.when(F.col("form") == form, value) if expr is None else expr.when(F.col("form") == form, value)
    return expr


def _flag_lines(lines: DataFrame) -> DataFrame:
    """Data lines with customer and text taken by position (null when absent)."""
    text_idx = _by_form("text")
    cust_idx = _by_form("customer")
    return lines.select(
        "source_file", "line_no", request_key("source_file", "line_no").alias("request_key"), "form", "received_at",
        (F.size("fields") > text_idx).alias("has_text"),
        ustrip(F.get(F.col("fields"), cust_idx)).alias("customer"),
        ustrip(F.get(F.col("fields"), text_idx)).alias("text"),
        _by_form("source").alias("source"),
    )


def parsed_lines(rows: DataFrame, dedupe: bool = True) -> DataFrame:
    """Customer and free text by position; lines too short for the text are dropped.

    Repeated lines are dropped after the two fields are taken, so the shuffle
    carries two strings instead of every field, and it is keyed by the request
    key: the later join with the model replies on that key needs no new shuffle.
    ``dedupe=False`` is for input already unique per (source_file, line_no).
    """
    flagged = _flag_lines(rows.where(F.col("line_no") >= 2))
    if dedupe:
        flagged = flagged.dropDuplicates(["request_key"])
    return flagged.where("has_text").select(
        "source_file", "line_no", "request_key", "form", F.coalesce("customer", F.lit("")).alias("customer"),
        "text", "source", "received_at",
    )


def request_key(source_file: Column | str, line_no: Column | str) -> Column:
    """``<source_file>:<line_no>``, the identity of a survey line in the model reply table."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.concat(sf, F.lit(":"), ln.cast("string"))


def model_input(parsed: DataFrame) -> DataFrame:
    """Answers worth classifying, redacted, as they are sent to the model."""
    return parsed.where(~is_trivial_feedback("text")).select(
        "source_file", "line_no", "request_key",
        "customer", scrub_pii("text").alias("text"), "source", "form", "received_at",
    )


def pii_exposure(parsed: DataFrame) -> DataFrame:
    """Per export file: texts containing e-mail, phone-like or IBAN patterns before redaction."""
    e, p, i = has_email("text"), has_phone("text"), has_iban("text")
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count(F.when(e, 1)).alias("n_email"),
        F.count(F.when(p, 1)).alias("n_phone"),
        F.count(F.when(i, 1)).alias("n_iban"),
        F.count(F.when(e | p | i, 1)).alias("n_any"),
    )


def parse_replies(replies: DataFrame, task: str = SURVEY_TASK) -> DataFrame:
    """Category and summary of each stored reply; not-kept replies get nulls."""
    kept = reply_is_kept("reply")
    return replies.where((F.col("task") == task) & F.col("reply").isNotNull()).select(
        "reply_id", "request_key", kept.alias("kept"),
        F.when(kept, reply_category("reply")).alias("category"),
        F.when(kept, reply_text("reply")).alias("text"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per (task, request_key) with a successful call: the latest success and the call count."""
    ok = F.col("reply").isNotNull()
    order = F.when(ok, F.struct("replied_at", "reply_id"))
    return (
        replies.groupBy("task", "request_key")
        .agg(
            F.max_by(F.struct("reply_id", "reply", "replied_at"), order).alias("r"),
            F.count(F.lit(1)).alias("n_calls"),
            F.count(F.when(ok, 1)).alias("n_ok"),
        )
        .where(F.col("n_ok") > 0)
        .select("task", "request_key", "r.reply_id", "r.reply", "r.replied_at", "n_calls")
    )


def latest_reply_per_key(replies: DataFrame, task: str) -> DataFrame:
    """``request_key, reply``: the latest successful reply of each key of one task.

    Grouping by the key alone (after the task filter) leaves the result
    hash-partitioned by ``request_key``, ready for the join with the requests.
    """
    ok = F.col("reply").isNotNull()
    return (
        replies.where((F.col("task") == task) & ok)
        .groupBy("request_key")
        .agg(F.max_by("reply", F.struct("replied_at", "reply_id")).alias("reply"))
    )


def failed_requests(replies: DataFrame) -> DataFrame:
    """Per (task, request_key) whose every call failed: attempts and the latest error."""
    return (
        replies.groupBy("task", "request_key")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count("reply").alias("n_ok"),
            F.max_by(F.struct("error", "replied_at"), F.struct("replied_at", "reply_id")).alias("last"),
        )
        .where(F.col("n_ok") == 0)
        .select("task", "request_key", "n_attempts",
                F.col("last.error").alias("last_error"), F.col("last.replied_at").alias("last_attempt"))
    )


def attach_replies(inputs: DataFrame, replies: DataFrame, task: str = SURVEY_TASK) -> DataFrame:
    """Backlog rows: model-input lines whose latest successful reply parses as kept."""
    return attach_latest(inputs, latest_reply_per_key(replies, task))


def attach_latest(inputs: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`attach_replies` with the per-key latest replies already computed."""
    return (
        inputs.join(latest, "request_key")
        .where(reply_is_kept("reply"))
        .select(
            "source_file", "line_no", "customer",
            reply_category("reply").alias("category"), reply_text("reply").alias("text"), "source",
        )
    )


def backlog_from(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Survey lines and stored model replies to the backlog rows."""
    return attach_replies(model_input(parsed_lines(rows)), replies)


def offline_classification(text: Column) -> Column:
    """Rule-based stand-in reply: first matching category and the first sentence."""
    category = None
    for label, pattern in OFFLINE_CATEGORY_PATTERNS:
        hit = text.rlike(pattern)
        category = F.when(hit, F.lit(label)) if category is None else category.when(hit, F.lit(label))
    sentence = F.regexp_extract(text, FIRST_SENTENCE, 1)
    summary = F.when(sentence == "", text).otherwise(sentence)
    return F.when(category.isNull(), F.lit("IRRELEVANT")).otherwise(
        F.concat(F.lit("KATEGORIE: "), category, F.lit(" | TEXT: "), summary)
    )


def classify(inputs: DataFrame, backend: Backend = OfflineBackend()) -> DataFrame:
    """One classification call per model-input line: request_key, reply, error."""
    prompt = F.concat(F.lit(CLASSIFY_PROMPT), F.col("text"))
    return call_model(inputs, prompt, ["source_file", "line_no", "request_key"], backend,
                      offline_classification(F.col("text")))


def funnel(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Per export file: lines surviving each stage from reading to the backlog."""
    lines = _flag_lines(rows.where(F.col("line_no") >= 2)).dropDuplicates(["request_key"])
    trivial = F.col("has_text") & is_trivial_feedback("text")
    staged = lines.select(
        "source_file", "has_text", trivial.alias("trivial"),
        (F.col("has_text") & ~trivial).alias("to_model"), "request_key",
    )
    task = replies.where(F.col("task") == SURVEY_TASK)
    status = task.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.max_by("reply", F.when(F.col("reply").isNotNull(), F.struct("replied_at", "reply_id"))).alias("reply"),
    )
    joined = staged.join(status, "request_key", "left")
    replied = F.col("to_model") & F.col("reply").isNotNull()
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("has_text"), 1)).alias("n_no_text"),
        F.count(F.when(F.col("trivial"), 1)).alias("n_trivial"),
        F.count(F.when(F.col("to_model"), 1)).alias("n_model_input"),
        F.count(F.when(replied, 1)).alias("n_replied"),
        F.count(F.when(F.col("to_model") & (F.col("n_calls") > 0) & F.col("reply").isNull(), 1)).alias("n_failed"),
        F.count(F.when(replied & reply_is_kept("reply"), 1)).alias("n_backlog"),
    )


def write_backlog(backlog: DataFrame, path: str) -> bool:
    """Write the backlog as ``;`` CSV with its German headers; an empty backlog keeps the previous file."""
    return write_csv(backlog, path, BACKLOG_HEADERS, skip_empty=True)


def run_live_backlog(rows: DataFrame, reply_table: str, out_path: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Classify every model-input line once, store the replies, and write the backlog from them.

    Personal data is redacted before the model call; failed calls are stored with
    their error and skipped, and the run continues.
    """
    inputs = model_input(parsed_lines(rows))
    stored = store_replies(classify(inputs, backend), reply_table, SURVEY_TASK)
    backlog = attach_replies(inputs, stored)
    write_backlog(backlog, out_path)
    return backlog


def publishable(backlog: DataFrame) -> DataFrame:
    """Backlog columns under their German headers (cleaned later by publication)."""
    return backlog.select(*[F.col(c).alias(h) for c, h in BACKLOG_HEADERS.items()])


def weekly_volume(inputs: DataFrame) -> DataFrame:
    """Model-input lines and distinct customers per (Monday of arrival week, form)."""
    return inputs.groupBy(utc_week_start("received_at").alias("week_start"), "form").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(F.col("customer") != "", F.col("customer"))).alias("n_customers"),
    )


def promoter_scores(rows: DataFrame, backlog: DataFrame) -> DataFrame:
    """Net promoter score per backlog category; answers without a backlog row form the group with category null."""
    answers = rows.where((F.col("form") == "B") & (F.col("line_no") >= 2)).select(
        "source_file", "line_no", ustrip(F.get("fields", F.lit(2))).alias("typed")).dropDuplicates(["source_file", "line_no"])
    scored = answers.where(F.col("typed").rlike(r"^(?:[0-9]|10)\z")).withColumn("score", F.col("typed").cast("int"))
    found = scored.join(backlog.select("source_file", "line_no", "category"), ["source_file", "line_no"], "left")
    counts = found.groupBy("category").agg(F.count(F.lit(1)).alias("n_answers"), F.count_if(F.col("score") >= 9).alias("n_promoters"),
                                           F.count_if(F.col("score") <= 6).alias("n_detractors"))
    return counts.withColumn("nps", 100.0 * (F.col("n_promoters") - F.col("n_detractors")) / F.col("n_answers"))


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, fields`` from one large export file without header, whose first two values are the first two."""
    fields = F.col("fields")
    return read_records(spark, path).select(
        fields[0].alias("source_file"), fields[1].cast("long").alias("line_no"),
        F.slice(fields, F.lit(3), F.greatest(F.size(fields) - 2, F.lit(0))).alias("fields"))


# --- jobs over a folder of input tables ------------------------------------------------


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_rows")


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")


def survey_lines_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey lines padded to their file's header width; over-long lines skipped."""
    return lenient_lines(_rows(spark, tables_dir))


def survey_files_strict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey export: header width, line counts and whether a strict read succeeds."""
    return strict_check(_rows(spark, tables_dir))


def survey_lines_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and free text of each survey line, taken by position."""
    return parsed_lines(_rows(spark, tables_dir)).drop("request_key", "received_at")


def survey_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey answers worth classifying, redacted, as sent to the model."""
    return model_input(parsed_lines(_rows(spark, tables_dir))).drop("form", "received_at")


def pii_exposure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey export, answers containing e-mail, phone-like or IBAN patterns."""
    return pii_exposure(parsed_lines(_rows(spark, tables_dir)))


def parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored survey replies parsed into category and summary."""
    return parse_replies(_replies(spark, tables_dir))


def latest_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply to use per model request: its latest successful call."""
    return latest_replies(_replies(spark, tables_dir))


def model_call_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model requests whose every call failed, for a retry."""
    return failed_requests(_replies(spark, tables_dir))


def survey_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey exports to the classified feedback backlog, from the stored model replies; also written as a CSV file."""
    backlog = materialize(backlog_from(_rows(spark, tables_dir), _replies(spark, tables_dir)))
    write_backlog(backlog, output_dir(spark, "backlog", tables_dir))
    return backlog


def nps_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net promoter score of the recommendation survey per feedback category."""
    rows = _rows(spark, tables_dir)
    return promoter_scores(rows, backlog_from(rows, _replies(spark, tables_dir)))


def survey_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey export, the lines surviving each stage up to the backlog."""
    return funnel(_rows(spark, tables_dir), _replies(spark, tables_dir))


def survey_classify_live(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Classify every survey model input with a model backend."""
    return classify(model_input(parsed_lines(_rows(spark, tables_dir))), backend)


def backlog_publish(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replace the published table at ``table`` with the survey backlog, under warehouse-safe column names."""
    table = table or output_dir(spark, "published-backlog", tables_dir)
    publish_path(publishable(backlog_from(_rows(spark, tables_dir), _replies(spark, tables_dir))), table)
    return spark.read.parquet(table)


def weekly_feedback_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified survey answers and customers per arrival week and form, kept current by a stream."""
    return weekly_volume(model_input(parsed_lines(_rows(spark, tables_dir))))

