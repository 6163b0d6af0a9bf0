"""Corpus operators against plain versions, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from vocalyst.llm import (
    chunked_bpe, exact_dedup, jaccard_join, license_scan, line_frequency, packing, quality_model,
    token_counts, warc_archive,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, digest string, size int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))

    base, passage = prose(400), prose(60)
    words = base.split(" ")
    out: list[str | None] = [None, "", " \n\t", "one", "two words", base, base, base.replace(" ", "  "), prose(3000)]
    for i in range(12):  # near copies with one word changed
        out.append(" ".join([*words[:30 * i], "changed", *words[30 * i + 1:]]))
    out += [f"{prose(80)}\n{passage}\n{prose(80)}" for _ in range(8)]
    out += ["Oneaea " * 300, "é" * 150 + "x" * 400, "Released under the MIT License.\nSee Apache\tLicense, Version 2.0",
            "a\x1cb c <|endoftext|> d  é Ǆ İ", "GNU Lesser General Public License v3 " + prose(50)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With nulls in every column but the id, and extra columns named like working columns."""
    rows = [(i, t, None, None if i % 5 == 0 else f"host{i % 3}", None, "x", None, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_exact_groups_even_when_digests_clash(docs, texts):
    same: dict[str, list] = {}
    for i, t in texts.items():
        same.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in same.values() for _, i in g}
    for digest in (exact_dedup.sha256_hex, lambda t: F.substring(exact_dedup.sha256_hex(t), 1, 1)):
        got = by_id(exact_dedup.duplicate_groups(docs, digest=digest))
        assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == want


def test_similar_groups_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = by_id(jaccard_join.similar_groups(docs, words=4, percent=85))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_short_texts_link_at_the_exact_threshold(spark):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "k l m n o p q"), (4, "k l m n o p q r")]
    got = by_id(jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].component_id for i in range(1, 5)] == [1, 1, 3, 4]  # 4 of 5 shingles shared, and 3 of 4


def test_null_and_repeated_ids_merge_only_like_texts(spark):
    a, b, c, d = (" ".join(f"{x}{y}" for y in "abcdefghijklmnopqrstuvwxyz") for x in "stuv")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (3, d), (9, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep in (exact_dedup.keep_one_copy, jaccard_join.keep_one_of_each_group):
        assert {tuple(r) for r in keep(docs).collect()} == {(9, a), (None, b), (7, c), (3, d)}
        assert keep(docs).count() == 4


def test_statistics_of_lines_and_windows(docs, texts):
    got = by_id(line_frequency.quality_report(docs))
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w in windows if windows.count(w) > 1} if len(windows) < 1000 else None
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        if often is not None:
            covered = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
            assert got[i].n_repeat_words == len(covered)


def test_common_lines_reject_pages_without_text_of_their_own(spark):
    menu = "home products contact imprint"
    pages = [(i, f"{menu}\nthe story number {'abcdefghijklmnopqrstuvwxyz'[i]} of this page " * 3, "h") for i in range(25)]
    pages += [(100 + i, f"{menu}\n{'xyzuvwrst'[i]}", "h") for i in range(9)] + [(200, menu, "other")]
    got = by_id(line_frequency.line_verdicts(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert all(got[100 + i].depleted for i in range(9))
    assert not got[200].depleted


def test_one_of_many_near_copies_stays(spark):
    lines = [" ".join(f"{a}{b}{c}" for c in "uvwxyz") for a in "rgb" for b in "klmn"]
    copies = []
    for i in range(60):  # each with one line changed
        own = f"only {''.join(chr(97 + int(c)) for c in str(i))} has this line instead of the other"
        copies.append((i + 1, "\n".join([*lines[:i % 12], own, *lines[i % 12 + 1:]]), "h"))
    copies.append((0, "\n".join(lines[:4]), "h"))  # too short to stay, so it must not keep the lines of the others
    got = by_id(line_frequency.quality_report(spark.createDataFrame(copies, "doc_id long, text string, source string")))
    assert [i for i, r in got.items() if r.kept] == [1]


def test_long_menus_are_common_and_exact_copies_are_not(spark):
    menu = "\n".join(f"menu entry {a}{b}" for a in "abcdef" for b in "vwxyz")
    rows = [(i, f"{menu}\nown {chr(97 + i // 10)}{chr(97 + i % 10)}", "h") for i in range(200)]
    rows += [(1000 + i, "a page of its own\nwith two lines", "h") for i in range(200)]
    got = by_id(line_frequency.line_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {i for i, r in got.items() if not r.depleted} == {0, *range(1000, 1200)}


def test_limit_of_common_lines_grows_with_the_host(spark):
    pages = [(i, f"shared by some\n{i:b}".replace("0", "o").replace("1", "l") if i < 30 else f"{i:b}".replace(
        "0", "o").replace("1", "l"), "h") for i in range(4000)]
    for n, left in ((100, False), (4000, True)):
        docs = spark.createDataFrame(pages[:n], "doc_id long, text string, source string")
        assert by_id(line_frequency.line_verdicts(docs))[29].clean_text.startswith("shared") == left


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_the_tokenizer_s(docs, texts):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    got = by_id(chunked_bpe.encode_documents(docs, file))
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = packing.pack_tokens(docs, TOKENIZERS).collect()
    for i, t in texts.items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        want = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(d for _, d in own), "<u4").tolist() == want
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_very_long_white_space_is_encoded():
    from tokenizers import Tokenizer

    text = "a" + " " * 1_000_000 + "b\n"
    ids = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.byte_bpe(TOKENIZERS)()(text).tolist() == [*ids, 1]


def test_licence_phrases_and_contained_notices(docs):
    got = by_id(license_scan.scan_licenses(docs))
    found = {d.label: d for r in got.values() for d in r.detections if d.kept}
    assert {"mit", "apache", "gpl", "MIT", "LGPL-3.0"} <= set(found)
    assert not any(d.kept for r in got.values() for d in r.detections if d.rule == "GPL title")


def test_grants_that_do_not_name_a_licence_word(spark):
    grants = ["Released under the terms of the GPLv3", "Distributed under the GPL v3", "available under GPLv3",
              "published on the terms of the GPL 3.0"]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(grants)), "doc_id long, text string")))
    assert all("GPL-3.0" in {d.label for d in got[i].detections if d.kept} for i in range(len(grants)))


def test_every_form_of_a_notice_holds_a_keyword():
    for name, keywords, title, address in license_scan.LICENCES:
        for form in [name.lower(), address, *("\n * ".join(t.split()) for t in title.split("|"))]:
            assert any(k in form for k in keywords.split("|")), (name, form)


def test_notices_wrapped_over_lines(spark):
    notices = {"GPL-3.0": "GNU General\n * Public License version 3", "SSPL-1.0": "Server-Side Public License"}
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(notices.items()), "doc_id string, text string")))
    assert all(label in {d.label for d in r.detections if d.kept} for label, r in got.items())


def test_shared_prefixes_do_not_change_counts():
    scores = {"a": -3.0, "b": -3.0, "ab": -2.0, "abc": -9.0, "c": -3.0, "bc": -1.5}
    words = ["ab", "abc", "abca", "b", "bcab", "", "x", "abx"]
    alone = {w: token_counts.word_counts([w], scores, 3)[w] for w in words}
    assert token_counts.word_counts(words, scores, 3) == alone
    assert alone["abc"] == 2 and alone[""] == 0


def test_archive_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(
        [(3, "u", "same"), (1, None, "same"), (2, "v\nw", None), (5, "v", ""), (4, "ü", "ä")], "page_id long, url string, html string")
    path = str(scratch_dir / "archive")
    warc_archive.write_archive(pages, path)
    got = by_id(warc_archive.read_archive(spark, path))
    assert {i: bytes(r.payload).decode() for i, r in got.items()} == {1: "same", 2: "", 3: "same", 4: "ä", 5: ""}
    assert "WARC-Type: revisit\r\n" in got[3].header and "WARC-Refers-To: <urn:page:1>" in got[3].header
    assert bytes(got[4].record).endswith("\r\n\r\nä\r\n\r\n".encode())
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_classifier_on_held_out_rows(spark, data_root):
    tables = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null")
    rows = quality_model.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_texts_of_pairs_are_compared_a_few_at_a_time(spark, monkeypatch):
    steps, run = {}, jaccard_join.map_batches
    monkeypatch.setattr(jaccard_join, "map_batches",
                        lambda df, fn, schema: steps.setdefault(fn.__name__, fn) and run(df, fn, schema))
    rows = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e f")], "id long, text string")
    links = jaccard_join._verified(rows, spark.createDataFrame([(1, 2)], "a long, b long"), 4, 60)
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    texts = [f"{i} " * 1000 for i in range(8000)]
    batch = pa.table({"a": range(8000), "b": range(8000), "text_a": texts, "text_b": texts}).to_batches()[0]
    tracemalloc.start()
    found = sum(len(b) for b in steps["compare"](iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 8000
    assert peak < 40e6  # all texts at once take 78 MB
