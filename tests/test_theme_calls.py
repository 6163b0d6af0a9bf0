"""The theme report through a model: against plain merging, with failures, and resumed."""

from __future__ import annotations

from pyspark.sql import functions as F

from vocalyst.operators.inference import CallableBackend
from vocalyst.plans import epics, theme_calls
from vocalyst.sources.reports import load_reports
from vocalyst.sources.tables import read_table


def test_recorded_replies_are_merged_level_by_level(spark, data_root):
    tables = str(data_root / "sf0.01")
    extracts = sorted(read_table(spark, tables, "ticket_extracts").collect(), key=lambda r: r.row_no)
    texts = [r.text for r in extracts if r.text is not None]
    recorded: dict = {}
    for r in sorted(read_table(spark, tables, "summary_replies").collect(), key=lambda r: (r.replied_at, r.reply_id)):
        if r.reply is not None:
            recorded[r.level, r.first_row] = r.reply
    want, last = {}, 1
    for i in range(0, len(texts), 50):
        some = texts[i:i + 50]
        want[0, i + 1] = (len(some), "\n".join("- " + t for t in some), recorded.get((0, i + 1)), None)
    while 50 ** (last + 1) < len(texts):
        last += 1
    for level in range(1, last + 1):
        size = 50 ** (level + 1)
        for start in range(1, len(texts) + 1, size):
            below = [(f, c[2]) for (k, f), c in sorted(want.items()) if k == level - 1 and start <= f < start + size and c[2] is not None]
            if below:
                reply = recorded.get((level, start))
                head = f"Basierend auf der Analyse von {len(extracts)} Tickets, sind hier die priorisierten Top 5 Problemfelder:\n"
                want[level, start] = (len(below), "".join(f"\n--- Batch {f} ---\n{t}\n" for f, t in below), reply,
                                      head + reply if level == last and reply is not None else None)
    got = theme_calls.epic_report_callable(spark, tables).collect()
    assert {(r.level, r.first_row): (r.n_inputs, r.input, r.reply, r.report) for r in got} == want
    assert len(got) == len(want)


def made_up_extracts(spark, n: int):
    return spark.range(n).select(F.col("id").alias("row_no"), F.when(F.col("id") % 10 != 3, F.concat(F.lit("Text "), "id")).alias("text"))


def test_a_run_resumes_and_a_failed_last_call_keeps_the_report(spark, scratch_dir):
    extracts, calls_made = made_up_extracts(spark, 1000), spark.sparkContext.accumulator(0)

    def model_failing_on(word: str):
        def factory():
            def model(prompts):
                calls_made.add(len(prompts))
                if any(word in p for p in prompts):
                    raise RuntimeError("made-up timeout")
                return [f"{p.count('Text ')} Texte" for p in prompts]
            return model
        return theme_calls.prompted(CallableBackend(factory, batch_size=1))

    calls, reports = str(scratch_dir / "calls"), str(scratch_dir / "reports")

    def run(word: str, rows=extracts):
        before = calls_made.value
        out = theme_calls.write_theme_report(rows, model_failing_on(word), calls, reports).collect()
        return {(r.level, r.first_row): r for r in out}, calls_made.value - before

    first, n = run("Text 500")  # 900 texts in 18 batches; one of them fails
    assert n == 19 and first[0, 451].reply is None and first[1, 1].n_inputs == 17
    assert first[1, 1].report.endswith("Top 5 Problemfelder:\n0 Texte") and " 1000 Tickets" in first[1, 1].report
    second, n = run("nothing")  # only the failed batch and the merge above it are asked again
    assert n == 2 and second[1, 1].n_inputs == 18
    third, n = run("nothing")
    assert n == 0 and third == second
    assert load_reports(spark, reports).count() == 3
    grown, n = run("--- Batch", made_up_extracts(spark, 1010))  # the last call fails
    assert grown[1, 1].reply is None and grown[1, 1].report is None
    assert load_reports(spark, reports).count() == 3
    assert theme_calls.run_theme_calls(extracts.limit(0), model_failing_on("x"), str(scratch_dir / "none")).count() == 0


def test_failed_merges_leave_no_empty_notes(spark):
    def factory():
        def model(prompts):
            if any(epics.REDUCE_PROMPT[:10] in p for p in prompts):
                raise RuntimeError("made-up timeout")
            return ["- [x] - y"] * len(prompts)
        return model

    markdown, _ = epics.build_epic_report(made_up_extracts(spark, 200), CallableBackend(factory))
    assert markdown.count() == 0
