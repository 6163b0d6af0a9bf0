"""Language-model calls as a table operator with a pluggable backend.

Two backends produce replies in the same layout:

- :class:`OfflineBackend` (default) answers with deterministic Spark expressions.
  It is a stand-in that keeps every job runnable without a model; it is not a
  language model.
- :class:`CallableBackend` wraps a user-supplied, picklable factory that returns
  a ``list[str] -> list[str]`` function. The factory is opened once per partition
  inside ``mapInPandas``; prompts travel to the Python workers as Arrow batches.
  The engine holds no endpoint or credential of its own.

Calls cost money and may repeat on task retries, so callers should write the
reply table once and read it back before branching on it. A failing call does
not fail the job: its row gets a null ``reply`` and the message in ``error``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vocalyst.session import materialize, ship_package, spread

ModelFn = Callable[[list[str]], list[str]]


@dataclass(frozen=True)
class OfflineBackend:
    """Deterministic rule-based replies computed inside the JVM."""

    name: str = "offline"


@dataclass(frozen=True)
class CallableBackend:
    """Replies from ``factory()(prompts)``; ``batch_size`` prompts per call.

    ``partitions`` sets how many tasks call the model at once (None keeps the
    input partitioning, spread over the cores when the input has few splits).
    """

    factory: Callable[[], ModelFn]
    batch_size: int = 16
    partitions: int | None = None
    name: str = "callable"


Backend = OfflineBackend | CallableBackend


def _replies(model: ModelFn, prompts: list[str]) -> list[str | None]:
    out = list(model(prompts))
    if len(out) != len(prompts):
        raise ValueError(f"model returned {len(out)} replies for {len(prompts)} prompts")
    return [None if r is None else str(r) for r in out]


def _call_partitions(factory: Callable[[], ModelFn], batch_size: int, keep: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        open_error = None
        try:
            model = factory()
        except Exception as exc:  # the whole partition fails alike; record it per row
            open_error = f"{type(exc).__name__}: {exc}"
        for pdf in batches:
            replies: list[str | None] = [None] * len(pdf)
            errors: list[str | None] = [open_error] * len(pdf)
            prompts = pdf["prompt"].tolist()
            if model is not None:
                for start in range(0, len(prompts), batch_size):
                    chunk = prompts[start:start + batch_size]
                    try:
                        replies[start:start + batch_size] = _replies(model, chunk)
                    except Exception as exc:  # find out which prompt it was: the others still get their reply
                        if len(chunk) == 1:
                            errors[start] = f"{type(exc).__name__}: {exc}"
                            continue
                        for i, prompt in enumerate(chunk, start):
                            try:
                                replies[i] = _replies(model, [prompt])[0]
                            except Exception as exc:
                                errors[i] = f"{type(exc).__name__}: {exc}"
            out_pdf = pdf[keep].copy()
            out_pdf["reply"] = replies
            out_pdf["error"] = errors
            yield out_pdf

    return run


def call_model(df: DataFrame, prompt: Column, keep: list[str], backend: Backend, offline: Column) -> DataFrame:
    """One model call per row: ``keep`` columns plus ``reply`` and ``error``.

    ``offline`` is the reply expression of the offline backend. For a callable
    backend the prompt column alone crosses to Python, next to the kept keys.
    """
    if isinstance(backend, OfflineBackend):
        return df.select(*keep, offline.alias("reply"), F.lit(None).cast("string").alias("error"))
    ship_package(df.sparkSession)
    narrow = df.select(*keep, prompt.alias("prompt"))
    narrow = narrow.repartition(backend.partitions) if backend.partitions else spread(narrow)
    fields = [f for f in narrow.schema.fields if f.name in keep]
    schema = StructType(fields + [StructField("reply", StringType()), StructField("error", StringType())])
    return narrow.mapInPandas(_call_partitions(backend.factory, backend.batch_size, keep), schema)


def split_failures(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful and failed calls of one stored reply table."""
    ok = replies.where(F.col("reply").isNotNull())
    failed = replies.where(F.col("reply").isNull())
    return ok, failed


REPLY_TABLE_COLUMNS = ["reply_id", "task", "request_key", "reply", "error", "replied_at"]


def store_replies(calls: DataFrame, table: str, task: str) -> DataFrame:
    """Append one stored row per model call to the reply table at ``table`` and return the table.

    ``calls`` has ``request_key``, ``reply`` and ``error``. The calls are written
    once, so every later step (parsing, joining, counting failures) reads stored
    replies and no model is called again. Reply ids continue after the largest
    stored id.
    """
    from vocalyst.operators.ordinal import with_ordinal

    spark = calls.sparkSession
    # Run the calls exactly once: numbering samples and shuffles its input, which
    # would otherwise evaluate the model step more than once.
    calls = materialize(calls.select("request_key", "reply", "error"))
    try:
        start = spark.read.parquet(table).agg(F.max("reply_id")).first()[0] or 0
    except Exception as exc:  # no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        start = 0
    rows = calls.select("request_key", "reply", "error")
    numbered = with_ordinal(rows, ["request_key"], name="reply_id", start=start + 1)
    stored = numbered.select(
        "reply_id", F.lit(task).alias("task"), "request_key", "reply", "error",
        F.current_timestamp().alias("replied_at"),
    )
    stored.write.mode("append").parquet(table)
    return spark.read.parquet(table)
