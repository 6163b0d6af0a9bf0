"""One large ``;``-separated file, read by many tasks although quoted values hold line breaks.

Spark cuts a text file at line ends, and whether a line end also ends a record depends on all quotes before it. So
the file is read twice: first each part counts its quotes, which tells for every part whether it begins
inside a quoted value; then each part parses its own records. The few records that cross from one
part to the next are put together afterwards.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.session import materialize, ship_package
from vocalyst.sources.csv import BOM

PART = ["path", "start"]


def parse_records(text: str, separator: str = ";") -> list[list[str]]:
    """The records of a piece of text that begins and ends with a record."""
    csv.field_size_limit(1 << 31)
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=separator))


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each batch by the part of the file they come from; a task can hold several parts."""
    for batch in batches:
        starts = batch.column("start").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(starts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield (batch.column("path")[a].as_py(), int(starts[a])), batch.column("value").slice(a, b - a)


def _quotes(lines: pa.Array) -> np.ndarray:
    """Quotes from the first of the ``lines`` to the end of each."""
    return np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64))


def _part_starts(lines: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """Per part: whether it begins inside a quoted value, and in which part that record began."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], list[int]] = {}
        for part, some in _by_part(batches):
            total = totals.setdefault(part, [0, 0, 0])  # quotes; line ends after an even and after an odd number of them
            so_far = total[0] + _quotes(some)
            odd = int((so_far % 2).sum())
            total[0], total[1], total[2] = int(so_far[-1]), total[1] + len(some) - odd, total[2] + odd
        rows = [(*part, *total) for part, total in totals.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*PART, "quotes", "even", "odd"])

    found = {}
    path, inside, opened = None, False, 0
    for r in lines.mapInArrow(count, "path string, start long, quotes long, even long, odd long").orderBy(*PART).toLocalIterator():
        if r.path != path:  # one row for each part of the files
            path, inside, opened = r.path, False, r.start
        found[r.path, r.start] = inside, opened
        ends_record = r.odd if inside else r.even
        after = (r.quotes + inside) % 2 == 1
        opened = r.start if after and (ends_record or not inside) else opened
        inside = after
    return found


def read_records(spark: SparkSession, path: str, separator: str = ";") -> DataFrame:
    """``fields``, an array of strings, for every record of the file (or files) at ``path``.

    Values come back unchanged, with their line breaks, quotes and white space; records keep their own length. A byte
    order mark is dropped, and so are blank lines. Quotes stand only around values, doubled inside them.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
    begins = spark.sparkContext.broadcast(_part_starts(lines))  # one entry for each part of the files

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records: list, part: tuple | None = None, piece: str | None = None) -> pa.RecordBatch:
            file, opened, at = part or (None, None, None)
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array(records, pa.list_(pa.string())), pa.array([file] * n, pa.string()), pa.array([opened] * n, pa.int64()),
                 pa.array([at] * n, pa.int64()), pa.array([piece] * n, pa.string())], ["fields", "path", "opened", "start", "piece"])

        current, inside, crossing, opened, held = None, False, False, 0, []
        for part, some in _by_part(batches):
            if part != current:
                if held:
                    yield rows([None], (current[0], opened, current[1]), "\n".join(held))
                current, held = part, []
                inside, opened = begins.value[part]
                crossing, opened = inside, opened if inside else part[1]
            after = (_quotes(some) + inside) % 2 == 1
            texts = some.to_pylist()
            ends = np.flatnonzero(~after)
            if len(ends) == 0:
                held += texts
            else:
                first = 0
                if crossing:  # the end of a record that began in an earlier part
                    first = int(ends[0]) + 1
                    yield rows([None], (current[0], opened, current[1]), "\n".join(held + texts[:first]))
                    held, crossing, opened = [], False, current[1]
                last = int(ends[-1]) + 1
                text = "\n".join(held + texts[first:last])
                records = [r for r in parse_records(text.removeprefix(BOM) if current[1] == 0 else text, separator) if r]
                if records:
                    yield rows(records)
                held = texts[last:]
            inside = bool(after[-1])
        if held:
            yield rows([None], (current[0], opened, current[1]), "\n".join(held))

    found = materialize(lines.mapInArrow(parse, "fields array<string>, path string, opened long, start long, piece string"))
    # As many pieces as a record has parts; a part gives up to two.
    whole = found.where("piece is not null").groupBy("path", "opened").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "piece")))["piece"], "\n").alias("text"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.removeprefix(BOM) if opened == 0 else t
                     for t, opened in zip(batch.column("text").to_pylist(), batch.column("opened").to_pylist(), strict=True)]
            records = [r for t in texts for r in parse_records(t, separator)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.list_(pa.string()))], ["fields"])

    return found.where("piece is null").select("fields").unionByName(whole.select("opened", "text").mapInArrow(join, "fields array<string>"))
