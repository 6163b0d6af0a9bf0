"""Incremental versions of the feedback and sales jobs on Structured Streaming.

Each job reads its input table as a stream of appended Parquet files, keeps its
progress in a checkpoint folder and can be stopped and restarted without losing
or double-counting rows. By default a job processes what has arrived and stops
(``availableNow``); with ``every="1 minute"`` it keeps running and returns the
streaming query. Results:

- append-only results (backlog rows, ticket extracts) go to a Parquet file sink,
  whose commit log makes each micro-batch land exactly once;
- aggregated results keep their state in Spark's state store and republish the
  whole result after each micro-batch as a new version folder
  (``<out>/v=<batch id>``); a rerun of a batch overwrites its own version, and
  readers take the newest complete version.

Repeated input rows are dropped by key with streaming de-duplication. No
watermark is set: late rows must still count in their own week or hour, so the
key state is kept for the life of the stream (RocksDB holds it off-heap).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vocalyst.functions.calendar import utc_hour, utc_week_start
from vocalyst.plans import sales as sales_plan
from vocalyst.plans import survey as survey_plan
from vocalyst.plans import tickets as tickets_plan
from vocalyst.session import materialize, work_dir
from vocalyst.sources.tables import table_path
from vocalyst.sources.versions import read_latest, write_version

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# --- plumbing --------------------------------------------------------------------------


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a stream of appended files.

    The schema is taken from the data. A single file is watched through its
    folder with a file-name filter, since stream sources watch folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("HDFSBackedStateStoreProvider"):
        return
    try:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    except Exception:  # the provider is fixed once a stream has run in this session
        pass


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Process everything available now, in as many micro-batches as needed, then stop.

    With ``every`` (for example ``"1 minute"``) the query keeps running on that
    processing-time trigger instead and its handle is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return None


def publish_versions(out: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``finish(batch)`` as version ``batch_id`` of ``out``.

    Each read of the batch runs its state store again, so a ``finish`` that reads it more than once materializes it first.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(finish(batch), out, batch_id)

    return publish


def read_latest_version(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version written by :func:`publish_versions`."""
    return read_latest(spark, out)


# --- streaming jobs ----------------------------------------------------------------------


def run_feedback_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame | StreamingQuery:
    """Rows per customer of an appended backlog table, republished after each batch."""
    _use_rocksdb(spark)
    counts = read_stream(spark, source, max_files_per_trigger).groupBy("customer").agg(
        F.count(F.lit(1)).alias("n")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_versions(out, lambda b: b))
    query = run_until_caught_up(writer, checkpoint, every)
    return query if query is not None else read_latest_version(spark, out)


def run_sales_icp(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame | StreamingQuery:
    """Per-segment sums kept in state; the full scored matrix is republished after each batch."""
    _use_rocksdb(spark)
    sums = sales_plan.segment_sums(sales_plan.typed_lines(read_stream(spark, source, max_files_per_trigger)))

    def finish(b: DataFrame) -> DataFrame:
        return sales_plan.score_segments(materialize(b)).select(*sales_plan.ICP_COLUMNS)

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish_versions(out, finish))
    query = run_until_caught_up(writer, checkpoint, every)
    return query if query is not None else read_latest_version(spark, out)


def run_survey_backlog(spark: SparkSession, source: str, replies: DataFrame, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame | StreamingQuery:
    """Backlog rows appended as survey lines arrive; each (source_file, line_no) once."""
    _use_rocksdb(spark)
    # The static side is reduced to one reply per key once, not in every micro-batch.
    latest = materialize(survey_plan.latest_reply_per_key(replies, survey_plan.SURVEY_TASK))
    lines = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["source_file", "line_no"])
    inputs = survey_plan.model_input(survey_plan.parsed_lines(lines, dedupe=False))
    backlog = survey_plan.attach_latest(inputs, latest)
    writer = backlog.writeStream.outputMode("append").format("parquet").option("path", out)
    query = run_until_caught_up(writer, checkpoint, every)
    return query if query is not None else spark.read.parquet(out)


def run_ticket_extracts(spark: SparkSession, source: str, replies: DataFrame, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame | StreamingQuery:
    """Problem extracts appended as ticket files land; each path once."""
    _use_rocksdb(spark)
    latest = materialize(survey_plan.latest_reply_per_key(replies, tickets_plan.TICKET_TASK))
    files = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["path"])
    extracts = tickets_plan.attach_latest_extracts(tickets_plan.ticket_inputs(tickets_plan.page_texts(files)), latest)
    writer = extracts.writeStream.outputMode("append").format("parquet").option("path", out)
    query = run_until_caught_up(writer, checkpoint, every)
    return query if query is not None else spark.read.parquet(out)


def run_weekly_volume(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame | StreamingQuery:
    """Model-input lines and distinct customers per (week, form); late lines join their own week."""
    _use_rocksdb(spark)
    lines = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["source_file", "line_no"])
    inputs = survey_plan.model_input(survey_plan.parsed_lines(lines, dedupe=False))
    week = utc_week_start("received_at").alias("week_start")
    per_customer = inputs.groupBy(week, "form", "customer").agg(F.count(F.lit(1)).alias("n"))

    def finish(b: DataFrame) -> DataFrame:
        return b.groupBy("week_start", "form").agg(
            F.sum("n").cast("bigint").alias("n_lines"),
            F.count(F.when(F.col("customer") != "", 1)).cast("bigint").alias("n_customers"),
        )

    writer = per_customer.writeStream.outputMode("complete").foreachBatch(publish_versions(out, finish))
    query = run_until_caught_up(writer, checkpoint, every)
    return query if query is not None else read_latest_version(spark, out)


def run_reply_monitor(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame | StreamingQuery:
    """Hourly call volume, failures and distinct requests per task, as calls are logged."""
    _use_rocksdb(spark)
    calls = read_stream(spark, source, max_files_per_trigger)
    hour = utc_hour("replied_at").alias("hour")
    per_key = calls.groupBy("task", hour, "request_key").agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("reply").isNull(), 1)).alias("failed")
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.groupBy("task", "hour").agg(
            F.sum("calls").cast("bigint").alias("n_calls"),
            F.sum("failed").cast("bigint").alias("n_failed"),
            F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        ).withColumn("failure_rate", F.col("n_failed") / F.col("n_calls"))

    writer = per_key.writeStream.outputMode("complete").foreachBatch(publish_versions(out, finish))
    query = run_until_caught_up(writer, checkpoint, every)
    return query if query is not None else read_latest_version(spark, out)


# --- jobs over a folder of input tables ------------------------------------------------


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = work_dir(spark, f"stream-{name}")
    return f"{run}/out", f"{run}/checkpoint"


def feedback_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer feedback counts kept current while backlog rows arrive."""
    out, ckpt = _run_dirs(spark, "feedback-counts")
    return run_feedback_counts(spark, table_path(tables_dir, "backlog_items"), out, ckpt)


def sales_icp_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICP matrix kept current while contract lines arrive."""
    out, ckpt = _run_dirs(spark, "sales-icp")
    return run_sales_icp(spark, table_path(tables_dir, "contract_lines"), out, ckpt)


def survey_backlog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog built continuously as survey lines arrive."""
    out, ckpt = _run_dirs(spark, "survey-backlog")
    replies = spark.read.parquet(table_path(tables_dir, "model_replies"))
    return run_survey_backlog(spark, table_path(tables_dir, "survey_rows"), replies, out, ckpt)


def ticket_extracts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem extracts appended as ticket files land."""
    out, ckpt = _run_dirs(spark, "ticket-extracts")
    replies = spark.read.parquet(table_path(tables_dir, "model_replies"))
    return run_ticket_extracts(spark, table_path(tables_dir, "ticket_files"), replies, out, ckpt)


def weekly_feedback_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified survey answers and customers per arrival week and form, kept current by a stream."""
    out, ckpt = _run_dirs(spark, "weekly-volume")
    return run_weekly_volume(spark, table_path(tables_dir, "survey_rows"), out, ckpt)


def reply_failure_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly model call volume and failures per task, kept current by a stream."""
    out, ckpt = _run_dirs(spark, "reply-monitor")
    return run_reply_monitor(spark, table_path(tables_dir, "model_replies"), out, ckpt)
