"""Languages, spelling variants and periodic runs against plain versions, on small texts made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from vocalyst.llm import language_id, periodic_runs, spelling

CLASHING = "doc_id long, text string, lang string, id string, n int, word string, runs int, score string"


def plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch per lag, the smallest lag first."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + p >= max(shortest, 2 * p) and i > start:
                    found.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 8, 60])
def test_runs_match_a_scan_of_all_lags(letters):
    rng = random.Random(letters)
    for size in [0, 1, 11, 12, 13, 40, 150, 400]:
        for shortest in (2, 12):
            words = [b"%d" % rng.randrange(letters) for _ in range(size)]
            for _ in range(size // 60):  # made-up loops
                a, p = rng.randrange(size), rng.randrange(1, 15)
                loop = words[a:a + p] * 4
                words[a:a + len(loop)] = loop
            assert list(map(tuple, periodic_runs.word_runs(words, shortest))) == plain_runs(words, shortest)


def test_runs_of_sequences_without_cubes():
    words = [b"a"]
    for _ in range(10):  # the Thue-Morse sequence, on which polynomial hashes fail
        words += [b"b" if w == b"a" else b"a" for w in words]
    assert list(map(tuple, periodic_runs.word_runs(words, 4))) == plain_runs(words, 4)


def test_long_texts_in_bounded_time():
    rng = random.Random(1)
    chain = [b"x"]  # each pass frees one more word at the front
    for i in range(60_000):
        chain += [b"%d" % (i + 1), b"%d" % i]
    few = [b"%d" % rng.randrange(2) for _ in range(100_000)]
    assert len(periodic_runs.word_runs(chain)) == 0
    assert len(periodic_runs.word_runs(few)) > 1000
    assert periodic_runs.word_runs([b"a"] * 500_000).tolist() == [[0, 500_000, 1]]


def test_texts_with_runs_and_odd_rows(spark):
    loop = " ".join(["one two three"] * 5)
    rows = [(1, f"start {loop} end"), (2, None), (3, ""), (4, " \n\t"), (None, "a b c"), (1, f"start {loop} end")]
    docs = spark.createDataFrame([(i, t, None, "x", 1, "w", 2, "s") for i, t in rows], CLASHING)
    got = sorted(periodic_runs.find_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_words))
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (None, 2, [], "a b c"), *[(1, 17, [(1, 15, 3)], "start one two three end")] * 2, (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], "")]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_words_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(400)} | {"aaaa", "aaaaa", "abab", "ababa"}
    n = {w: rng.randint(1, 99) for w in words}
    got = spelling.near_pairs(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {(r.word, r.near) for r in got} == {(a, b) for a in words for b in words if edits(a, b) == 1}
    assert all(r.near_n == n[r.near] for r in got) and len(got) == len({(r.word, r.near) for r in got})


def test_forms_and_roots(spark):
    # Made-up misspellings: three steps lead from the rarest to the usual form.
    counts = {"believe": 700, "belieeve": 130, "belieevee": 25, "xbelieevee": 5, "receive": 40, "receibe": 9, "Ärgern": 6, "seldom": 4}
    texts = [(i, f" {w.upper() if i % 2 and w[0] != 'Ä' else w}, ") for w, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame([(i, t, None, "x", 1, "w", 2, "s") for i, t in [*texts, (1, None), (None, "")]], CLASHING)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "believe": (None, "believe", 700, 1, None), "belieeve": ("believe", "believe", 130, 2, 700),
        "belieevee": ("belieeve", "believe", 25, 2, 130), "xbelieevee": ("belieevee", "believe", 5, 1, 25),
        "receive": (None, "receive", 40, 1, None), "receibe": (None, "receibe", 9, 1, None), "Ärgern": (None, "Ärgern", 6, 0, None)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_language_scores_match_a_plain_classifier(spark):
    learned = [("en", "the cat and the dog"), ("en", "a house on the hill"), ("de", "der Hund und die Katze"), ("de", "ein Haus auf dem Hügel"), (None, "zzz")]
    model = language_id.train(spark.createDataFrame(learned, "lang string, text string"))
    assert model["languages"] == ["de", "en"]

    def buckets(text: str) -> Counter:
        return Counter(b for order in language_id.grams(text) for b in order.tolist() if b < language_id.BUCKETS)

    known = {lang: sum((buckets(t) for x, t in learned if x == lang), Counter()) for lang in ("de", "en")}
    odd = ["the hill", "Die KATZE!", "x", "1, 2 ...", "", None, "the hill", "über " * 60_000]
    docs = spark.createDataFrame([(i if i else None, t, "en", "x", 1, "w", 2, "s") for i, t in enumerate(odd)], CLASHING)
    got = {r.doc_id or 0: r for r in language_id.identify(docs, model).collect()}
    for i, text in enumerate(odd[:7]):
        if not any(c.isalpha() for c in text or ""):
            assert (got[i].lang_pred, got[i].score) == ("und", 0.0)
            continue
        logs = {lang: sum(k * math.log((seen[b] + 0.5) / (seen.total() + 0.5 * language_id.BUCKETS)) for b, k in buckets(text).items())
                for lang, seen in known.items()}
        best = max(sorted(logs), key=logs.get)
        assert got[i].lang_pred == best
        assert np.isclose(got[i].score, 1 / sum(math.exp(v - logs[best]) for v in logs.values()))
    assert got[7].lang_pred == "de"


def test_grams_stay_within_words():
    used = [int((b < language_id.BUCKETS).sum()) for b in language_id.grams("Ab, c")]
    assert used == [3, 5, 3, 1]  # a b c; _a ab b_ _c c_; _ab ab_ _c_; _ab_
    assert all((x == y).all() for x, y in zip(language_id.grams("ÄB"), language_id.grams("äb"), strict=True))


def test_no_languages_learned(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = language_id.train(none)
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [tuple(r) for r in language_id.identify(docs, model).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(none, model).count() == 0
