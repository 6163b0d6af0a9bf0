"""Periodic runs of words: stretches that repeat their first words at least twice, at any period.

Every word of a run stands in it twice or more. So a word that stands once in a text belongs
to no run and splits the text; inside each part more words are now single and split it again.
Ordinary prose falls to pieces too short for a run within a few passes. Only the parts that
survive are scanned for equal words at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vocalyst.llm.common import map_batches, texts_of

PAIRS = 1 << 20  # places compared at a time


def surviving_parts(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` of the word numbers (below their count) that can hold a run.

    The number of passes is bounded, so that no text takes quadratic time. The scan is exact on any
    part, so a part that could still be split costs time and changes no result.
    """
    n = len(words)
    at = np.flatnonzero(np.bincount(words, minlength=1)[words] > 1)
    for _ in range(4 * n.bit_length()):
        part = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
        at = at[np.bincount(part, minlength=1)[part] >= shortest]
        if len(at) == 0:
            return []
        part = np.cumsum(np.diff(at, prepend=-2) != 1)
        _, which, times = np.unique(part * n + words[at], return_inverse=True, return_counts=True)
        often = times[which] > 1
        if often.all():
            break
        at = at[often]
    cuts = np.flatnonzero(np.diff(at) != 1) + 1
    return [(int(p[0]), int(p[-1]) + 1) for p in np.split(at, cuts) if len(p) >= shortest]


class Extensions:
    """How far two places of a sequence agree, from numbers for its stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        self.levels = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
        while 2 ** len(self.levels) <= len(words):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            distinct, numbers = np.unique(last[:-half] * len(words) + last[half:], return_inverse=True)
            if len(distinct) == len(numbers):  # no stretch of this length stands twice
                break
            self.levels.append(numbers)

    def _extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        moved = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            numbers, size = self.levels[level], 2 ** level
            back = size if step < 0 else 0
            i, j = a + step * moved - back, b + step * moved - back
            inside = (i >= 0) & (j < len(numbers))
            moved[inside] += size * (numbers[i[inside]] == numbers[j[inside]])
        return moved

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and ``b`` on (``a < b``)."""
        return self._extend(a, b, 1)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree before ``a`` and ``b``."""
        return self._extend(a, b, -1)


def scan_lags(words: np.ndarray, shortest: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of the maximal runs of a part, by start and period.

    A run of period p has at least p places in a row that equal the one p words later, so at each
    lag it is enough to look at every p-th place and to extend the matches.
    """
    n = len(words)
    lags = np.arange(1, n // 2 + 1)
    need = np.maximum(lags, shortest - lags)
    checks = -(-(n - lags) // need)
    extensions, found = Extensions(words), [np.empty((0, 3), np.int64)]
    blocks = np.flatnonzero(np.diff(np.cumsum(checks) // PAIRS)) + 1
    for some in np.split(np.arange(len(lags)), blocks):
        lag, step = np.repeat(lags[some], checks[some]), np.repeat(need[some], checks[some])
        first = np.repeat(np.cumsum(checks[some]) - checks[some], checks[some])
        place = (np.arange(len(lag)) - first) * step
        same = words[place] == words[place + lag]
        lag, step, place = lag[same], step[same], place[same]
        back = extensions.before(place, place + lag)
        equal = back + extensions.after(place, place + lag)
        runs = equal >= step
        found.append(np.stack([place - back, equal + lag, lag], axis=1)[runs])
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A stretch also matches at multiples of its period; the smallest comes first.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def word_runs(words: list[bytes], shortest: int = 12) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of ``words``, by start and period."""
    seen: dict[bytes, int] = {}
    numbers = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    found = [scan_lags(numbers[a:b], shortest) + (a, 0, 0) for a, b in surviving_parts(numbers, shortest)]
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` with only the first period of every run."""
    if len(runs) == 0:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Per row: ``id_col``, ``n_words``, ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed``.

    Words are split at ASCII white space. A run is a stretch of at least ``shortest`` words and two
    periods that no neighbouring word extends; it is listed with its smallest period. ``collapsed`` is the
    text, its words joined by one space, without the words that follow the first period of a run.
    A null or empty text has no words and no runs. Repeated rows and null ids are handled row by row.
    """
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, found, collapsed = [], [np.empty((0, 3), np.int64)], []
            for text in b.column("text").cast(pa.binary()):
                words = text.as_py().split()  # bytes split at ASCII white space only
                found.append(word_runs(words, shortest))
                sizes.append(len(words))
                collapsed.append(b" ".join(without_repeats(words, found[-1])))
            ends = np.cumsum([len(f) for f in found])
            parts = [pa.array(c) for c in np.concatenate(found).T]
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                parts, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(sizes, pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])

    schema = f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_batches(rows, scan, schema).withColumnRenamed("id", id_col)
