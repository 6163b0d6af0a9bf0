"""Retries of failed model calls, against plain counts, and across restarts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vocalyst.sources.tables import read_table
from vocalyst.streaming import retries

LOG = "task string, request_key string, reply string, replied_at timestamp"
OLD = datetime(2025, 1, 1)


def test_states_of_recorded_calls(spark, data_root):
    tables = str(data_root / "sf0.01")
    calls = defaultdict(list)
    for r in read_table(spark, tables, "model_replies").collect():
        calls[r.task, r.request_key].append(r)
    want = {}
    for key, rows in calls.items():
        failed = [r.replied_at for r in rows if r.reply is None]
        if failed:
            status = "answered" if len(failed) < len(rows) else "given_up" if len(failed) >= 5 else "waiting"
            again = max(failed) + timedelta(minutes=2 ** (len(failed) - 1)) if status == "waiting" else None
            want[key] = (len(failed), status, again)
    got = retries.model_call_retries(spark, tables).collect()
    assert {(r.task, r.request_key): (r.n_failed, r.status, r.next_try_at) for r in got} == want and len(got) == len(want)


def test_due_requests_are_tried_once_also_across_restarts(spark, scratch_dir):
    log, out, checkpoint = (str(scratch_dir / d) for d in ("log", "out", "checkpoint"))
    tried = []

    def model(due):  # made up: answers everything but "bad"
        tried.append(sorted(r.request_key for r in due.collect()))
        return due.withColumn("reply", F.when(F.col("request_key") != "bad", "ok"))

    def append(*rows):
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(log)

    def run():
        states = retries.run_retries(spark, log, out, checkpoint, model).collect()
        return {r.request_key: (r.n_failed, r.status) for r in states}

    append(("t", "good", None, OLD), ("t", "bad", None, OLD), ("t", "done", None, OLD), ("t", "done", "x", OLD),
           ("t", "fine", "x", OLD), *[("t", "lost", None, OLD)] * 5)
    first = run()
    assert tried == [["bad", "good"]]
    assert first == {"good": (1, "waiting"), "bad": (1, "waiting"), "done": (1, "answered"), "lost": (5, "given_up")}
    # The calls of the first run come back as logged ones; the second pause has only begun.
    assert run() == {"good": (1, "answered"), "bad": (2, "waiting"), "done": (1, "answered"), "lost": (5, "given_up")}
    append(("t", "late", None, OLD))
    assert run()["late"] == (1, "waiting") and tried == [["bad", "good"], ["late"]]


def test_only_requests_with_failed_calls_are_kept(spark, scratch_dir):
    def run(name, *rows):
        spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(str(scratch_dir / name / "log"))
        paths = [str(scratch_dir / name / d) for d in ("log", "out", "checkpoint")]
        states = retries.run_retries(spark, *paths).collect()
        kept = spark.read.parquet(f"{paths[1]}/states").collect()
        return {(r.task, r.request_key, r.n_failed, r.status) for r in states}, {(r.task, r.request_key) for r in kept}

    assert run("answered", ("t", "a", "x", OLD), ("t", "b", "x", OLD)) == (set(), set())
    states, kept = run("mixed", ("t", "a", "x", OLD), ("t", None, None, OLD), ("t", None, None, OLD), (None, "a", None, OLD),
                       (None, "a", "x", OLD), (None, "a", "x", OLD), ("a", "t", None, OLD))
    assert states == {("t", None, 2, "waiting"), (None, "a", 1, "answered"), ("a", "t", 1, "waiting")}
    assert kept == {("t", None), (None, "a"), ("a", "t")}


def test_a_running_job_retries_without_new_calls(spark, scratch_dir):
    log, out = str(scratch_dir / "log"), str(scratch_dir / "out")
    soon = datetime.now() - timedelta(seconds=45)  # due about a quarter of a minute from now
    rows = spark.createDataFrame([("t", "a")], "task string, request_key string").select(
        "*", F.lit(None).cast("string").alias("reply"), (F.current_timestamp() - F.expr("interval 45 seconds")).alias("replied_at"))
    rows.write.parquet(log)
    query = retries.run_retries(spark, log, out, str(scratch_dir / "checkpoint"), lambda due: due.withColumn("reply", F.lit("ok")), "1 second")
    try:
        for _ in range(60):
            query.awaitTermination(1)
            try:
                if [r.status for r in retries.request_states(spark, out).collect()] == ["answered"]:
                    break
            except Exception:  # no state written yet
                continue
        assert [(r.n_failed, r.status) for r in retries.request_states(spark, out).collect()] == [(1, "answered")]
        assert (datetime.now() - soon).total_seconds() >= 60
    finally:
        query.stop()
