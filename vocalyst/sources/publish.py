"""Publishing a result as a warehouse table, replacing it whole.

Warehouses reject spaces and punctuation in column names, so headers are
cleaned first: space, ``-`` and ``/`` become ``_``; ``(``, ``)`` and ``?`` are
removed; runs of ``_`` stay. Two headers that clean to the same name are an
error rather than a silent overwrite.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_TO_UNDERSCORE = re.compile(r"[ \-/]")
_REMOVED = re.compile(r"[()?]")


class PublishError(ValueError):
    """The input cannot be published."""


def clean_header(name: str) -> str:
    return _REMOVED.sub("", _TO_UNDERSCORE.sub("_", name))


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header; colliding names are rejected."""
    cleaned = [clean_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        key = new.lower()
        if key in seen:
            raise PublishError(f"headers {seen[key]!r} and {original!r} both clean to {new!r}")
        seen[key] = original
    return df.toDF(*cleaned)


def publish_table(df: DataFrame | None, table: str, fmt: str = "parquet") -> int:
    """Replace ``table``'s rows and schema with ``df``; returns the row count.

    A missing or empty input is refused and the table is left as it was. The
    input is written once to a staging location below the session's checkpoint
    folder and counted from there, so the publication reads a fixed result.
    """
    if df is None:
        raise PublishError("nothing to publish: no input")
    staged = clean_headers(df).checkpoint(eager=True)
    n = staged.count()
    if n == 0:
        raise PublishError("nothing to publish: the input has no rows")
    staged.write.mode("overwrite").format(fmt).option("overwriteSchema", "true").saveAsTable(table)
    return n


def publish_path(df: DataFrame | None, path: str) -> int:
    """:func:`publish_table` for a path-addressed Parquet table instead of a catalog table."""
    if df is None:
        raise PublishError("nothing to publish: no input")
    staged = clean_headers(df).checkpoint(eager=True)
    n = staged.count()
    if n == 0:
        raise PublishError("nothing to publish: the input has no rows")
    staged.write.mode("overwrite").parquet(path)
    return n
