"""Recurring themes against a plain count of word pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from vocalyst.plans import themes
from vocalyst.sources.tables import read_table


def plain_themes(texts: list[tuple[str, str]]) -> dict[str, tuple]:
    held = []
    for kind, text in texts:
        words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
        held.append((kind, {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}))
    counts = Counter(p for _, pairs in held for p in pairs)
    frequent = {p for p, n in counts.items() if 100 * n >= len(texts)}
    both = Counter(c for _, pairs in held for c in combinations(sorted(pairs & frequent), 2))
    root = {p: p for p in frequent}

    def find(p: str) -> str:
        while root[p] != p:
            p = root[p]
        return p

    for (a, b), n in both.items():
        if 2 * n >= counts[a] + counts[b] - n:
            root[find(a)] = find(b)
    groups = defaultdict(set)
    for p in frequent:
        groups[find(p)].add(p)
    rows = []
    for pairs in groups.values():
        voiced = Counter(kind for kind, own in held if own & pairs)
        rows.append((min(pairs, key=lambda p: (-counts[p], p)), sorted(pairs), voiced["ticket"], voiced["survey"]))
    rows.sort(key=lambda r: (-r[2] - r[3], r[0]))
    return {r[0]: (*r[1:], i) for i, r in enumerate(rows, 1)}


def test_themes_of_stored_feedback(spark, data_root):
    tables = str(data_root / "sf0.01")
    texts = [(kind, r.text) for kind, t in (("ticket", "ticket_extracts"), ("survey", "backlog_items"))
             for r in read_table(spark, tables, t).collect() if r.text is not None]
    got = themes.recurring_problem_themes(spark, tables).collect()
    assert {r.theme: (r.pairs, r.n_tickets, r.n_survey, r.rank) for r in got} == plain_themes(texts) and got


def test_one_problem_in_varied_wording_is_one_theme(spark):
    # Made-up complaints: the same problem with changing surroundings, and texts that share nothing.
    texts = [("ticket", f"{w} die KARTE, lädt  nicht mehr{e}") for i in range(20) for w, e in [(f"wort{i}", f" seit{i}")]]
    texts += [("survey", f"a{i} b{i} c{i}") for i in range(150)] + [("survey", None), ("survey", ""), ("survey", "wort")]
    rows = spark.createDataFrame(texts, "kind string, text string")
    top = themes.recurring_themes(rows).orderBy("rank").first()
    assert (top.theme, top.pairs, top.n_texts) == ("die karte", ["die karte", "karte lädt", "lädt nicht", "nicht mehr"], 20)
    assert themes.theme_report(themes.recurring_themes(rows)).first().markdown == f"{themes.REPORT_TITLE}\n\n1. die karte (20 Texte)"
    assert themes.recurring_themes(rows.limit(0)).count() == 0


def test_combinations_are_counted_once_per_set(spark):
    sets = spark.range(40).select(F.array(F.lit(7), F.lit(3), 100 + F.col("id") % 2).alias("pairs"))
    got = {(r.src, r.dst): r.n for r in themes.together(sets).collect()}
    assert got == {(3, 7): 40, (3, 100): 20, (3, 101): 20, (7, 100): 20, (7, 101): 20}
