"""Erasure of one customer, against plain Python over the same tables."""

from __future__ import annotations

import pytest

from vocalyst.plans import erasure
from vocalyst.sources.tables import read_table


def removed_rows(rows: dict[str, list], name: str) -> dict[str, int]:
    wanted = name.strip().lower()

    def same(value) -> bool:
        return bool(wanted) and value is not None and value.lower().strip() == wanted

    numbers = {r.kundennr for r in rows["contract_lines"] if same(r.kunde)}
    fields = [r for r in rows["survey_rows"] if r.line_no >= 2 and len(r.fields) > (r.form == "B") and same(r.fields[r.form == "B"])]
    keys = {f"{r.source_file}:{r.line_no}" for r in fields}
    labels = [r.content.split("Kunde/Modul: ", 1)[-1].split(" | Feedback: ", 1)[0] for r in rows["feedback_vectors"]]
    return {
        "backlog_items": sum(same(r.customer) for r in rows["backlog_items"]),
        "contract_lines": sum(same(r.kunde) or r.kundennr in numbers for r in rows["contract_lines"]),
        "survey_rows": len(fields),
        "model_replies": sum(r.task == "survey" and r.request_key in keys for r in rows["model_replies"]),
        "feedback_vectors": sum(map(same, labels)),
    }


@pytest.mark.parametrize("name", ["Stadt Nordhafen", "  STADT nordhafen ", " ", None])
def test_rows_of_one_customer_are_removed_once(spark, data_root, scratch_dir, name):
    tables, cleaned = str(data_root / "sf0.01"), str(scratch_dir / "cleaned")
    rows = {t: read_table(spark, tables, t).collect() for t in erasure.TABLES}
    want = removed_rows(rows, name or "")
    got = {r.table_name: (r.n_removed, r.n_kept) for r in erasure.erase_customer(spark, tables, cleaned, name).collect()}
    assert got == {t: (n, len(rows[t]) - n) for t, n in want.items()}
    assert all(want.values()) == bool((name or "").strip())
    again = erasure.erase_customer(spark, cleaned, str(scratch_dir / "again"), name).collect()
    assert all(r.n_removed == 0 and r.n_kept == got[r.table_name][1] for r in again)
    for t in erasure.TABLES:
        assert read_table(spark, cleaned, t).schema == read_table(spark, tables, t).schema


def test_tables_are_not_cleaned_in_place(spark, scratch_dir):
    with pytest.raises(ValueError):
        erasure.erase_customer(spark, f"{scratch_dir}/", str(scratch_dir), "x")
