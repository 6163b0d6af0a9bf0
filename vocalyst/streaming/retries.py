"""Failed model calls, tried again after a growing pause while calls keep being logged.

The log of calls is read as a stream. An aggregation counts per request how often it has failed and whether it was
answered. Only requests with a failed call go on to the timers, which run in Python. When a timer goes off the request is
handed to the model, and the call is written to the log, from where it comes back into the stream like any other.

Every micro-batch writes its new states and its calls into folders of its own number. A batch that is run again
after a restart finds the calls it has already made and does not repeat them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from vocalyst.session import materialize, ship_package, work_dir
from vocalyst.sources.tables import table_path
from vocalyst.sources.versions import complete_versions, version_path, write_version
from vocalyst.streaming.jobs import STATE_STORE, read_stream, run_until_caught_up

MOST_FAILURES = 5
FIRST_PAUSE_S = 60
KEY = ["task", "request_key"]
STATE = "n_failed long, answered boolean, last_failed long"
CHANGE = f"task string, request_key string, {STATE}, due boolean"


def retry_timers() -> StatefulProcessor:
    """Keeps the counts of one request with failed calls and wakes up when it is to be tried again.

    The class is made here so that Spark's state runner, which knows nothing of this package, gets it whole.
    """
    names, state_type, most, pause_us = [c.split()[0] for c in CHANGE.split(", ")], STATE, MOST_FAILURES, FIRST_PAUSE_S * 1_000_000

    class RetryTimers(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.calls = handle.getValueState("calls", state_type)

        def row(self, key: tuple, state: tuple, due: bool) -> Row:
            return Row(**dict(zip(names, (*reversed(key), *state, due), strict=True)))

        def is_waiting(self, n_failed: int, answered: bool, last_failed: int) -> bool:
            return not answered and n_failed < most

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
            known = self.calls.get()
            if known and self.is_waiting(*known):
                for timer in list(self.handle.listTimers()):
                    self.handle.deleteTimer(timer)
            counts = next(rows)  # the only one, with all calls so far
            state = counts.n_failed, counts.answered, counts.last_failed
            self.calls.update(state)
            if self.is_waiting(*state):
                self.handle.registerTimer((counts.last_failed + (pause_us << (counts.n_failed - 1))) // 1000)
            yield self.row(key, state, False)

        def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
            yield self.row(key, tuple(self.calls.get()), True)

        def close(self) -> None:
            pass

    return RetryTimers()


def _is_waiting() -> Column:
    return ~F.col("answered") & (F.col("n_failed") < MOST_FAILURES)


def request_states(spark: SparkSession, out: str) -> DataFrame:
    """Per request with a failed call: ``task, request_key, n_failed, status, next_try_at``, as of the last micro-batch."""
    changes = spark.read.parquet(f"{out}/states")
    fields = [F.col(c) for c in ("n_failed", "answered", "last_failed")]
    latest = changes.groupBy(*KEY).agg(F.max_by(F.struct(*fields), "v").alias("s")).select(*KEY, "s.*").where("n_failed > 0")
    pause = F.lit(FIRST_PAUSE_S * 1_000_000) * F.pow(F.lit(2), F.col("n_failed") - 1).cast("long")
    return latest.select(
        *KEY, "n_failed", F.when(F.col("answered"), "answered").when(_is_waiting(), "waiting").otherwise("given_up").alias("status"),
        F.when(_is_waiting(), F.timestamp_micros(F.col("last_failed") + pause)).alias("next_try_at"))


def run_retries(spark: SparkSession, log: str, out: str, checkpoint: str, model: Callable[[DataFrame], DataFrame] | None = None,
                every: str | None = None) -> DataFrame | StreamingQuery:
    """Follow the ``log`` of calls (``task, request_key, reply, replied_at``) and repeat failed ones when their time has come.

    ``model`` takes ``task, request_key`` of the requests that are due and adds ``reply`` (null if the call failed).
    Its calls are kept in ``<out>/calls`` and followed like the log. Without a model the job only keeps the
    states current. With ``every`` it keeps running; otherwise it handles what is there and what is due, and stops.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    columns = [*KEY, "reply", "replied_at"]
    logged = read_stream(spark, log).select(*columns)
    spark.createDataFrame([], logged.schema).write.mode("overwrite").parquet(f"{out}/calls/none")  # so that there is a folder to follow
    own = spark.readStream.schema(logged.schema).option("recursiveFileLookup", "true").parquet(f"{out}/calls")
    failed = F.col("reply").isNull()
    counts = logged.unionByName(own).groupBy(*KEY).agg(
        F.count_if(failed).alias("n_failed"), F.bool_or(~failed).alias("answered"),
        F.max(F.when(failed, F.unix_micros("replied_at"))).alias("last_failed"))
    # The keys change places for a shuffle between the two states, since Spark cannot open both in one task.
    changes = counts.where("n_failed > 0").groupBy(*reversed(KEY)).transformWithState(retry_timers(), CHANGE, "update", "processingTime")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        due = batch.where("due").select(*KEY)
        if model is not None and batch_id not in complete_versions(spark, f"{out}/calls") and not due.isEmpty():
            write_version(model(due).select(*KEY, "reply", F.current_timestamp().alias("replied_at")), f"{out}/calls", batch_id)
        changed = batch.where("not due").drop("due")
        if batch_id == 0 or not changed.isEmpty():  # the first one also says that there are none
            changed.write.mode("overwrite").parquet(version_path(f"{out}/states", batch_id))

    settings = {
        # Batches without new calls exist for the timers; a run that is to stop would never run out of them.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(bool(every)).lower(),
        # Spark refuses a state behind updated counts, as it could drop late rows. Without a watermark no row is late.
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(handle), checkpoint, every)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return query if query is not None else request_states(spark, out)


def model_call_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requests with failed calls were answered, wait for their next try, or are given up."""
    run = work_dir(spark, "stream-retries")
    return run_retries(spark, table_path(tables_dir, "model_replies"), f"{run}/out", f"{run}/checkpoint")
