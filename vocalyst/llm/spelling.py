"""Spelling variants: words one inserted, deleted or replaced letter apart, and the usual form of each.

Comparing all words is out of the question, and so is sending all words with a common pair of letters to
one place. Each word's letter pairs are ordered from rare to common. The three rarest are its prefix, and
two of them that do not overlap are its pivots. One edit destroys at most one pivot, so the other one
stands in the near word too, at most one place away, and lies in the prefix of one of the two words.

The edit then lies on one side of the surviving pivot. All letters on the other side are equal, and so is one
half of the edited side. These equal letters and the length of the word are what pivots and prefixes
are joined on, so few words meet that are not near; each pair that meets is compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches, stored

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A to Z are lower-cased. Null texts have no words."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    written = docs.select(F.explode(runs).alias("written")).groupBy("written").agg(F.count(F.lit(1)).alias("n"))
    folded = written.groupBy(F.translate("written", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n"))
    return folded.where(F.col("n") >= min_count)


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two of the ascending ``places`` that lie two or more apart and cost least together."""
    cheapest: list[tuple[int, int]] = []  # the best single choice among the first 1, 2, ... places
    pairs = []
    for k, place in enumerate(places):
        apart = k - (k > 0 and places[k - 1] == place - 1)
        if apart:
            before, first = cheapest[apart - 1]
            pairs.append((before + cost[k], first, place))
        cheapest.append(min([(cost[k], place), *cheapest[-1:]]))
    return min(pairs)[1:]


def prefix_keys(word: str, places: list[int]) -> Iterator[str]:
    """What a word one edit away shares with ``word`` if the letter pair at one of ``places`` survives the edit."""
    n = len(word)
    for p in places:
        half = (p + 2 + n) // 2  # the edit is behind the pair, in the second or in the first half of the rest
        yield f"{n} {word[:half]}"
        yield f"{n} {word[:p + 2]} {word[half:]}"
        half = p // 2  # the edit is before the pair, in the first or in the second half
        yield f"{n}  {word[half:]}"
        yield f"{n} {word[:half]}  {word[p:]}"


def pivot_keys(word: str, first: int, second: int) -> Iterator[str]:
    """The :func:`prefix_keys` of all words one edit away: it lies behind the first pivot or before the second."""
    for longer in (-1, 0, 1):
        n = len(word) + longer
        half = (first + 2 + n) // 2
        yield f"{n} {word[:half]}"
        yield f"{n} {word[:first + 2]} {word[half - longer:]}"
        half = (second + longer) // 2
        if half >= longer:
            yield f"{n}  {word[half - longer:]}"
        yield f"{n} {word[:half]}  {word[second:]}"


def near_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of ``words`` (``word``, ``n``) one edit apart.

    The words are distinct, of :data:`LETTERS` and at least four letters long.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    counted = words.select(F.explode(grams).alias("pair")).groupBy("pair").count()
    frequency = dict(map(tuple, counted.toLocalIterator()))  # at most 90 x 90 pairs of letters
    rank = {pair: i for i, pair in enumerate(sorted(frequency, key=lambda p: (frequency[p], p)))}

    def keys(as_pivot: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = []
                for word, n in zip(b.column("word").to_pylist(), b.column("n").to_pylist(), strict=True):
                    ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
                    last = sorted(ranks)[2]
                    places = [i for i, r in enumerate(ranks) if r <= last]
                    found = pivot_keys(word, *pivots(places, [frequency[word[i:i + 2]] for i in places])) \
                        if as_pivot else prefix_keys(word, places)
                    rows += [(key, word, n, last) for key in found]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int32()), strict=True)],
                    ["key", "word", "n", "last"])

        return map_batches(words.select("word", F.col("n").cast("long")), run, "key string, word string, n long, last int")

    a, b = keys(True).alias("a"), keys(False).alias("b")
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("b.last") >= F.col("a.last")) & one_edit)
    both = F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"),
                              F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")])
    return met.select(F.inline(both)).distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Per word of all texts: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's ``form`` is the most frequent word one edit away (of equals the first in code-point order) if it
    occurs at least ``ratio`` times as often, else null. ``root`` is the end of the chain of forms, the word itself if
    it has none. Repeated rows count each time; null and empty texts have no words, and without words there are no rows.
    """
    if ratio < 2 or min_letters < 4:
        raise ValueError("ratio must be at least 2 and min_letters at least 4")
    words = stored(word_counts(docs, text_col, min_letters, min_count), "words")
    best = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Counts grow by the ratio from form to form, which bounds the chains; each round doubles the steps taken.
    top = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(top, ratio))))):
        onward = roots.toDF("root", "next")
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
