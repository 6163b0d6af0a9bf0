"""The reader of large CSV files, cut at every place, against the csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest

from vocalyst.plans.survey import load_export
from vocalyst.sources.large_csv import read_records

SIZES = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]


@pytest.fixture()
def part_bytes(spark):
    before = {s: spark.conf.get(s) for s in SIZES}

    def use(n: int) -> None:
        spark.conf.set(SIZES[0], str(n))
        spark.conf.set(SIZES[1], "1")

    yield use
    for s, value in before.items():
        spark.conf.set(s, value)


def records(df) -> list[list[str]]:
    return sorted(r.fields for r in df.collect())


@pytest.mark.parametrize("size", [1, 2, 3, 5, 7, 11, 16, 23, 40, 90, 1000])
def test_any_cut_gives_the_same_records(spark, scratch_dir, part_bytes, size):
    # Made-up values with everything that can be mistaken for the end of a record.
    rows = [["k", "v"], ["a\nb", '"', ""], ["", ""], ["\n\n\n", 'x";"y\n";', "ü;"], ["1", "\r\n\n"], ["einzeln"], ["z" * 30 + "\n" + '"' * 9, " r "]]
    text = io.StringIO()
    csv.writer(text, delimiter=";", lineterminator="\n").writerows(rows)
    (scratch_dir / "in.csv").write_bytes(b"\xef\xbb\xbf" + text.getvalue().encode())
    part_bytes(size)
    assert records(read_records(spark, str(scratch_dir / "in.csv"))) == sorted(rows)


def test_many_records_in_several_files(spark, scratch_dir, part_bytes):
    rng, rows = random.Random(8), []
    for name in ("a.csv", "b.csv"):
        some = [["".join(rng.choices('ab;"\n\r ', k=rng.randint(1, 12))) for _ in range(rng.randint(1, 4))] for _ in range(3000)]
        with open(scratch_dir / name, "w", encoding="utf-8", newline="") as f:
            csv.writer(f, delimiter=";", lineterminator="\r\n").writerows(some)
        rows += some
    part_bytes(4000)
    df = read_records(spark, str(scratch_dir))
    assert spark.read.text(str(scratch_dir)).rdd.getNumPartitions() > 10
    assert records(df) == sorted(rows)


def test_loaded_export(spark, scratch_dir):
    (scratch_dir / "in.csv").write_text('f.csv;1;x;"a\nb"\ng.csv;2\n', encoding="utf-8")
    assert sorted(map(tuple, load_export(spark, str(scratch_dir / "in.csv")).collect())) == [("f.csv", 1, ["x", "a\nb"]), ("g.csv", 2, [])]
    (scratch_dir / "none.csv").write_text("", encoding="utf-8")
    assert load_export(spark, str(scratch_dir / "none.csv")).count() == 0
