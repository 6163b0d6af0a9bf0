"""Plan shape and partitioning properties of the jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vocalyst.plans import dashboard, epics, survey
from vocalyst.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    dashboard.backlog_counts_by_customer, dashboard.top_themes,
    dashboard.icp_with_feedback, survey.survey_model_input, survey.survey_backlog, survey.survey_funnel,
    epics.extract_batches,
])
def test_relational_jobs_stay_in_the_jvm(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = dashboard.backlog_drill_down(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer), EqualTo(customer,Stadt Nordhafen)]" in plan
    assert "category" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_batches_cover_each_text_once(spark, data_root):
    extracts = read_table(spark, str(data_root / "sf0.01"), "ticket_extracts")
    rows = epics.batches(extracts.repartition(7)).orderBy("batch_start").collect()
    texts = [t for (t,) in extracts.where(F.col("text").isNotNull()).orderBy("row_no").select("text").collect()]
    assert [r.batch_start for r in rows] == list(range(1, len(texts) + 1, 50))
    assert all(r.n_texts == 50 for r in rows[:-1]) and 1 <= rows[-1].n_texts <= 50
    for r in rows:
        start = r.batch_start - 1
        assert r.batch_text == "\n".join("- " + t for t in texts[start:start + 50])
