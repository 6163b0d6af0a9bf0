"""HTML support tickets to problem statements per product module.

A ticket tree is a table of ``(path, content)`` where the folder part of the
path is the product module. Pages are reduced to text, personal data is
redacted before any model sees it, short pages are dropped and long ones cut;
the stored model reply of each page then becomes its problem statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.functions.html import html_to_text
from vocalyst.functions.text import (
    IRRELEVANT,
    MIN_TICKET_CHARS,
    TICKET_PROMPT_CHARS,
    scrub_pii,
    ustrip,
)
from vocalyst.operators.inference import Backend, OfflineBackend, call_model, store_replies
from vocalyst.plans.survey import latest_reply_per_key
from vocalyst.session import materialize, output_dir, spread
from vocalyst.sources.csv import write_csv
from vocalyst.sources.tables import read_table

ROOT_MODULE = "Hauptordner"
EXTRACT_CATEGORY = "Ticket-Extrakt"
TICKET_TASK = "ticket"

# Extract CSV headers, in order.
EXTRACT_HEADERS = {
    "module": "Ordner / Modul",
    "file_name": "Quelle (Dateiname)",
    "category": "Kategorie",
    "text": "Original-Wortlaut (Freitext)",
}

# Instruction sent with each ticket when a real model is used.
EXTRACT_PROMPT = (
    "Welchen Mangel am Produkt meldet dieser Text? Antworte mit höchstens zwei Sätzen ohne Namen und Kontaktdaten. "
    "Meldet er keinen, antworte mit dem einen Wort IRRELEVANT.\n\n"
)

# Offline extractor: a ticket without a problem sentence counts as routine support.
# A sentence starts with a word after punctuation, a navigation dot or a ticket number; it names a problem.
PROBLEM_SENTENCE = (
    r"(?u)(?:^|[.!?·]\s+|\b[A-Z]\d{3}-\d{7}\s+)"
    r"([A-ZÄÖÜ][a-zäöüß]+\s[^.!?·]{0,300}?(?:fehler|langsam|hängt|lädt nicht|verliert|falsch|stürzt|"
    r"schwer zu finden|kaum bedienbar|verschachtelt|fehlt|wünschen|klicks|übernimmt keine)[^.!?·]{0,300}[.!?])"
)


def file_name_of(path: Column) -> Column:
    """The last segment of a ticket path."""
    return F.element_at(F.split(path, "/"), -1)


def module_of(path: Column) -> Column:
    """The folder part of the path, or the root module for files at the top."""
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return F.when(path.contains("/"), folder).otherwise(F.lit(ROOT_MODULE))


def is_html_name(path: Column) -> Column:
    """True for ``.html`` names in any letter case (``.htm`` and others are not read)."""
    return F.lower(file_name_of(path)).endswith(".html")


def page_texts(files: DataFrame) -> DataFrame:
    """Module, file name and plain text of every ``.html`` file."""
    path = F.col("path")
    read = spread(files.where(is_html_name(path)).select("path", "content"))
    return read.select(
        "path", module_of(path).alias("module"), file_name_of(path).alias("file_name"),
        html_to_text(F.col("content")).alias("text"),
    )


def ticket_inputs(pages: DataFrame, min_chars: int = MIN_TICKET_CHARS, max_chars: int = TICKET_PROMPT_CHARS) -> DataFrame:
    """Redacted page texts, long enough after redaction, cut to ``max_chars``."""
    redacted = pages.select("path", "module", "file_name", scrub_pii("text").alias("text"))
    return redacted.where(F.char_length("text") >= min_chars).select(
        "path", "module", "file_name", F.substring("text", 1, max_chars).alias("text")
    )


def attach_extracts(inputs: DataFrame, replies: DataFrame) -> DataFrame:
    """Tickets whose latest successful reply, stripped, is anything but exactly IRRELEVANT."""
    return attach_latest_extracts(inputs, latest_reply_per_key(replies, TICKET_TASK))


def attach_latest_extracts(inputs: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`attach_extracts` with the per-key latest replies already computed."""
    replies = latest.select(F.col("request_key").alias("path"), ustrip("reply").alias("reply"))
    return inputs.select("path", "module", "file_name").join(replies, "path").where(
        F.col("reply") != F.lit(IRRELEVANT)
    ).select("path", "module", "file_name", F.lit(EXTRACT_CATEGORY).alias("category"), F.col("reply").alias("text"))


def extracts_from(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Ticket files and stored model replies to the problem extracts."""
    return attach_extracts(ticket_inputs(page_texts(files)), replies)


def inventory(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Per module: files, files read, files with bad bytes, model inputs and extracts; each page is parsed once."""
    path, content = F.col("path"), F.col("content")
    read = is_html_name(path)
    pages = spread(files.select("path", "content")).select(
        "path", module_of(path).alias("module"), read.alias("read"),
        (read & ~F.is_valid_utf8(content.cast("string"))).alias("bad"),
        html_to_text(F.when(read, content)).alias("text"),
    )
    to_model = F.coalesce(F.char_length(scrub_pii("text")) >= MIN_TICKET_CHARS, F.lit(False))
    flags = pages.select("path", "module", "read", "bad", to_model.alias("to_model"))
    latest = latest_reply_per_key(replies, TICKET_TASK).select(
        F.col("request_key").alias("path"), (ustrip("reply") != F.lit(IRRELEVANT)).alias("problem"))
    return flags.join(latest, "path", "left").groupBy("module").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("read").alias("n_read"),
        F.count_if("bad").alias("n_bad_bytes"),
        F.count_if("to_model").alias("n_model_input"),
        F.count_if(F.col("to_model") & F.col("problem")).alias("n_extracts"),
    )


def offline_extraction(text: Column) -> Column:
    """Rule-based stand-in reply: IRRELEVANT for routine support, else the first problem sentence."""
    sentence = F.regexp_extract(text, PROBLEM_SENTENCE, 1)
    return F.when(sentence == "", F.lit(IRRELEVANT)).otherwise(sentence)


def extract_problems(inputs: DataFrame, backend: Backend = OfflineBackend()) -> DataFrame:
    """One extraction call per ticket input: path, reply, error."""
    prompt = F.concat(F.lit(EXTRACT_PROMPT), F.col("text"))
    return call_model(inputs, prompt, ["path"], backend, offline_extraction(F.col("text")))


def write_extracts(extracts: DataFrame, path: str) -> bool:
    """Write the extracts as ``;`` CSV with their German headers; none keeps the previous file."""
    return write_csv(extracts, path, EXTRACT_HEADERS, skip_empty=True)


def run_live_extracts(files: DataFrame, reply_table: str, out_path: str,
                      backend: Backend = OfflineBackend()) -> DataFrame:
    """Ask the model once per ticket input, store the replies, and write the extracts from them."""
    inputs = ticket_inputs(page_texts(files))
    calls = extract_problems(inputs, backend).withColumnRenamed("path", "request_key")
    stored = store_replies(calls, reply_table, TICKET_TASK)
    extracts = attach_extracts(inputs, stored)
    write_extracts(extracts, out_path)
    return extracts


# --- jobs over a folder of input tables ------------------------------------------------


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_files")


def ticket_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Module, file name and plain text of every HTML ticket."""
    return page_texts(_files(spark, tables_dir))


def ticket_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket texts as sent to the problem extractor: redacted, long enough, cut to 3,000 characters."""
    return ticket_inputs(page_texts(_files(spark, tables_dir)))


def ticket_problem_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML tickets to problem statements per module, from the stored model replies; also written as a CSV file."""
    extracts = materialize(extracts_from(_files(spark, tables_dir), read_table(spark, tables_dir, "model_replies")))
    write_extracts(extracts, output_dir(spark, "ticket-extracts", tables_dir))
    return extracts


def ticket_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per module: ticket files found, read, with bad bytes, sent to the model and extracted."""
    return inventory(_files(spark, tables_dir), read_table(spark, tables_dir, "model_replies"))


def ticket_extract_live(spark: SparkSession, tables_dir: str, backend: Backend = OfflineBackend()) -> DataFrame:
    """Ask a model backend for each ticket's concrete problem."""
    return extract_problems(ticket_inputs(page_texts(_files(spark, tables_dir))), backend)
