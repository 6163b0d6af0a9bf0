"""Round trips of the file sources and sinks, publication guards, and stream restarts."""

from __future__ import annotations

from threading import Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from vocalyst.plans import dashboard, survey, tickets
from vocalyst.sources.csv import read_csv_lenient, read_csv_strict, write_csv
from vocalyst.sources.publish import PublishError, clean_header, clean_headers, publish_path
from vocalyst.sources.reports import load_reports, store_reports
from vocalyst.sources.tables import read_table
from vocalyst.streaming import jobs


def test_csv_round_trip_with_bom_and_quotes(spark, scratch_dir):
    rows = [("Aheim", 'sagt "ja"; gut', None), ("Ö", "zwei\nZeilen", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(scratch_dir / "out")
    assert write_csv(df.coalesce(1), path, {"a": "Kunde", "b": "Original-Wortlaut (Freitext)", "c": "Quelle"})
    raw = next((scratch_dir / "out").glob("part-*.csv")).read_bytes()
    assert raw.startswith("\ufeffKunde;".encode())
    back = read_csv_lenient(spark, path)
    assert back.columns == ["Kunde", "Original-Wortlaut (Freitext)", "Quelle"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_skip_empty_keeps_previous(spark, scratch_dir):
    path = str(scratch_dir / "out")
    write_csv(spark.createDataFrame([("x",)], "a string"), path)
    assert not write_csv(spark.createDataFrame([], "a string"), path, skip_empty=True)
    assert [r.a for r in read_csv_lenient(spark, path).collect()] == ["x"]


def test_lenient_read_pads_short_rows_and_skips_long_ones(spark, scratch_dir):
    f = scratch_dir / "in.csv"
    f.write_text("k;v;w\n1;a;b\n2;short\n3;a;b;long\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_csv_lenient(spark, str(f)).collect())
    assert got == [("1", "a", "b"), ("2", "short", None)]
    with pytest.raises(Exception):
        read_csv_strict(spark, str(f)).collect()


@pytest.mark.parametrize("line", ["3;4;", "3;4;;5", "3;4;;;", '"3;x";4;;'])
def test_empty_extra_fields_count_as_too_many(spark, scratch_dir, line):
    f = scratch_dir / "long.csv"
    f.write_text(f'a;b\n1;"x;y;""z"""\n2\n{line}\n', encoding="utf-8")
    rows = read_csv_lenient(spark, str(f))
    assert sorted(tuple(r) for r in rows.collect()) == [("1", 'x;y;"z"'), ("2", None)]
    assert rows.count() == 2
    with pytest.raises(Exception, match="more fields"):
        read_csv_strict(spark, str(f)).collect()


def test_publish_cleans_headers_and_refuses_empty(spark, scratch_dir):
    assert clean_header("Original-Wortlaut (Freitext)") == "Original-Wortlaut_Freitext".replace("-", "_")
    assert clean_header("Ordner / Modul") == "Ordner___Modul"
    with pytest.raises(PublishError):
        clean_headers(spark.createDataFrame([("a", "b")], "`a b` string, `a-b` string"))
    target = str(scratch_dir / "table")
    assert publish_path(spark.createDataFrame([("x",)], "`Quelle?` string"), target) == 1
    with pytest.raises(PublishError):
        publish_path(spark.createDataFrame([], "a string"), target)
    assert spark.read.parquet(target).columns == ["Quelle"]


def test_report_store_and_latest(spark, scratch_dir):
    store = str(scratch_dir / "reports")
    store_reports(spark, store, "epics", spark.createDataFrame([("# A",)], "markdown string"))
    store_reports(spark, store, "epics", spark.createDataFrame([("# B",)], "markdown string"))
    latest = {r.kind: r for r in dashboard.latest_per_kind(load_reports(spark, store)).collect()}
    assert latest["epics"].markdown == "# B" and latest["epics"].report_id == 2
    assert latest["sales"].markdown == "Kein Report gefunden." and latest["sales"].report_id is None


def _split_table(spark, tables, name, folder, parts):
    """Write a table as ``parts`` files in ``folder`` (one per slice), returning the file paths."""
    df = read_table(spark, tables, name)
    df.repartition(parts).write.parquet(str(folder / "all"))
    return sorted((folder / "all").glob("part-*.parquet"))


def _feed(files, folder, upto):
    folder.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = folder / f.name
        if not target.exists():
            target.write_bytes(f.read_bytes())


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_feedback_counts_stream_survives_restart(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.01")
    files = _split_table(spark, tables, "backlog_items", scratch_dir, 4)
    src, out, ckpt = scratch_dir / "src", str(scratch_dir / "out"), str(scratch_dir / "ckpt")
    _feed(files, src, 2)
    jobs.run_feedback_counts(spark, str(src), out, ckpt, max_files_per_trigger=1)
    _feed(files, src, 4)
    final = jobs.run_feedback_counts(spark, str(src), out, ckpt, max_files_per_trigger=1)
    want = dashboard.counts_by(read_table(spark, tables, "backlog_items"), "customer")
    assert _rows(final, ["customer", "n"]) == _rows(want, ["customer", "n"])


def test_survey_backlog_stream_survives_restart_and_repeats(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.01")
    files = _split_table(spark, tables, "survey_rows", scratch_dir, 3)
    replies = read_table(spark, tables, "model_replies")
    src, out, ckpt = scratch_dir / "src", str(scratch_dir / "out"), str(scratch_dir / "ckpt")
    _feed(files, src, 2)
    jobs.run_survey_backlog(spark, str(src), replies, out, ckpt, max_files_per_trigger=1)
    _feed(files, src, 3)
    (src / "again.parquet").write_bytes(files[0].read_bytes())  # a file delivered twice
    final = jobs.run_survey_backlog(spark, str(src), replies, out, ckpt)
    cols = ["source_file", "line_no", "customer", "category", "text", "source"]
    want = survey.backlog_from(read_table(spark, tables, "survey_rows"), replies)
    assert _rows(final, cols) == _rows(want, cols)


def test_sales_icp_stream_updates_its_state_once(spark, scratch_dir):
    updated, ended = [], Event()

    class Listener(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            updated.append(sum(op.numRowsUpdated for op in event.progress.stateOperators))

        def onQueryTerminated(self, event):
            ended.set()

    lines = [("Stadt A", "10", "5", "Karten", "1"), ("Stadt A", None, None, "Karten", None), (None, "x", "0,1", "Karten", "2"),
             ("Stadt B", "7", "5", None, "3")]
    source = str(scratch_dir / "src")
    spark.createDataFrame(lines, "kunde string, gesamt string, prozent string, artikelgruppe string, vertragsnr string").write.parquet(source)
    listener = Listener()
    spark.streams.addListener(listener)
    try:
        final = jobs.run_sales_icp(spark, source, str(scratch_dir / "out"), str(scratch_dir / "ckpt"))
        assert ended.wait(60)
    finally:
        spark.streams.removeListener(listener)
    assert final.count() == sum(updated) == 2


def test_ticket_stream_equals_batch(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.01")
    files = _split_table(spark, tables, "ticket_files", scratch_dir, 2)
    replies = read_table(spark, tables, "model_replies")
    src, out, ckpt = scratch_dir / "src", str(scratch_dir / "out"), str(scratch_dir / "ckpt")
    _feed(files, src, 1)
    jobs.run_ticket_extracts(spark, str(src), replies, out, ckpt)
    _feed(files, src, 2)
    final = jobs.run_ticket_extracts(spark, str(src), replies, out, ckpt)
    cols = ["path", "module", "file_name", "category", "text"]
    want = tickets.extracts_from(read_table(spark, tables, "ticket_files"), replies)
    assert _rows(final, cols) == _rows(want, cols)


def test_reply_monitor_and_weekly_volume_streams(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.01")
    monitor = jobs.run_reply_monitor(
        spark, f"{tables}/model_replies.parquet", str(scratch_dir / "m"), str(scratch_dir / "mc")
    )
    replies = read_table(spark, tables, "model_replies")
    assert monitor.agg(F.sum("n_calls")).first()[0] == replies.count()
    weekly = jobs.run_weekly_volume(
        spark, f"{tables}/survey_rows.parquet", str(scratch_dir / "w"), str(scratch_dir / "wc")
    )
    inputs = survey.model_input(survey.parsed_lines(read_table(spark, tables, "survey_rows")))
    assert weekly.agg(F.sum("n_lines")).first()[0] == inputs.count()


def _tiny_workbook(path):
    """A made-up two-sheet workbook using shared strings, inline strings, numbers and gaps."""
    import zipfile

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel_ns}"><sheets>'
                   '<sheet name="Erste" sheetId="1" r:id="rId7"/><sheet name="Zweite" sheetId="2" r:id="rId8"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Target="worksheets/sheet1.xml" Type="x"/>'
                   '<Relationship Id="rId7" Target="/xl/worksheets/sheet2.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Kunde</t></si><si><t>Gesamt</t></si>'
                   '<si><r><t>Stadt </t></r><r><t>Aheim</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>1234.5</v></c></row>'
                   '<row r="4"><c r="C4" t="inlineStr"><is><t>12,5</t></is></c></row>'
                   "</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   "<is><t>not the first sheet</t></is></c></row></sheetData></worksheet>")


def test_workbook_reader_reads_first_sheet(spark, scratch_dir):
    from vocalyst.sources.workbook import scan_workbooks

    folder = scratch_dir / "books"
    folder.mkdir()
    _tiny_workbook(folder / "vertraege.xlsx")
    (folder / "notes.txt").write_text("ignored")
    df = scan_workbooks(spark, str(folder))
    assert df.columns == ["source_file", "source_row", "Kunde", "Gesamt"]
    assert sorted(tuple(r) for r in df.collect()) == [
        ("vertraege.xlsx", 2, "Stadt Aheim", "1234.5"), ("vertraege.xlsx", 4, None, "12,5"),
    ]


def test_survey_exports_from_files(spark, scratch_dir, data_root):
    from vocalyst.sources.files import scan_survey_exports

    folder = scratch_dir / "exports"
    folder.mkdir()
    # A made-up export: BOM, quoted field with a separator and a line break, a bad byte, a short line.
    (folder / "umfrage_a_1.csv").write_bytes(
        "\ufeffKunde;Datum;Note;Freitext\r\nAheim;1.1.;2;\"Menü; zu tief\nund langsam\"\r\n".encode()
        + b"Beheim;2.1.;1;kaputt \xff Druck\r\nCedorf;3.1.\r\n"
    )
    rows = scan_survey_exports(spark, str(folder), "A")
    got = {r.line_no: r.fields for r in rows.collect()}
    assert got[1] == ["Kunde", "Datum", "Note", "Freitext"]
    assert got[2][3] == "Menü; zu tief\nund langsam"
    assert got[3][3] == "kaputt \ufffd Druck" and got[4] == ["Cedorf", "3.1."]
    parsed = {(r.line_no, r.text) for r in survey.parsed_lines(rows).collect()}
    assert parsed == {(2, "Menü; zu tief\nund langsam"), (3, "kaputt \ufffd Druck")}
    assert scan_survey_exports(spark, str(scratch_dir / "missing"), "A").count() == 0

    from vocalyst.sources.files import scan_survey_folders

    both = scan_survey_folders(spark, {"A": str(folder), "B": str(scratch_dir / "missing")})
    assert both.count() == rows.count()


def test_ticket_tree_from_folder(spark, scratch_dir):
    from vocalyst.sources.files import scan_ticket_tree

    root = scratch_dir / "tickets"
    (root / "Karten" / "Druck").mkdir(parents=True)
    (root / "a.html").write_bytes(b"<p>Start</p>")
    (root / "Karten" / "Druck" / "b.HTML").write_bytes(b"<p>Drucken geht nicht</p>")
    (root / "Karten" / "c.htm").write_bytes(b"<p>nicht gelesen</p>")
    files = scan_ticket_tree(spark, str(root))
    got = {r.path: (r.module, r.text) for r in tickets.page_texts(files).collect()}
    assert got == {"a.html": ("Hauptordner", "Start"), "Karten/Druck/b.HTML": ("Karten/Druck", "Drucken geht nicht")}


def test_documents_fall_back_to_whole_rows(spark):
    from vocalyst.plans.retrieval import documents

    table = spark.createDataFrame([(2, "x", 1.5), (1, "y", None)], "row_no long, name string, score double")
    got = [r.content for r in documents(table).orderBy("row_id").collect()]
    assert got == ['{"name":"y","score":""}', '{"name":"x","score":"1.5"}']


def test_live_backlog_calls_the_model_once_per_line(spark, data_root, scratch_dir):
    from vocalyst.operators.inference import CallableBackend

    tables = str(data_root / "sf0.001")
    rows = read_table(spark, tables, "survey_rows")
    calls = spark.sparkContext.accumulator(0)

    def factory():
        def model(prompts):
            """A made-up classifier: fails on 'Export', answers without a pipe on 'Druck', else Usability."""
            calls.add(len(prompts))
            if any("Export" in p for p in prompts):
                raise RuntimeError("timeout")
            return ["Usability ohne Trenner" if "Druck" in p else "KATEGORIE: Usability | TEXT: " + p.rsplit("\n", 1)[-1][:40]
                    for p in prompts]

        return model

    reply_table, out = str(scratch_dir / "replies"), str(scratch_dir / "backlog")
    backlog = survey.run_live_backlog(rows, reply_table, out, CallableBackend(factory=factory, batch_size=1))
    inputs = survey.model_input(survey.parsed_lines(rows))
    stored = spark.read.parquet(reply_table)
    assert calls.value == inputs.count() == stored.count()
    failed = stored.where(F.col("reply").isNull()).count()
    malformed = stored.where(F.col("reply") == "Usability ohne Trenner").count()
    assert failed > 0 and malformed > 0 and stored.where(F.col("error").isNotNull()).count() == failed
    assert backlog.count() == inputs.count() - failed - malformed
    assert calls.value == inputs.count()  # building the backlog did not call the model again
    assert read_csv_lenient(spark, out).columns == ["Kunde", "Kategorie", "Original-Wortlaut (Freitext)", "Quelle"]


def test_live_extracts_with_offline_backend(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    files = read_table(spark, tables, "ticket_files")
    extracts = tickets.run_live_extracts(files, str(scratch_dir / "replies"), str(scratch_dir / "extracts"))
    assert extracts.count() > 0
    assert extracts.where(F.col("text") == "IRRELEVANT").count() == 0
    header = read_csv_lenient(spark, str(scratch_dir / "extracts")).columns
    assert header == ["Ordner / Modul", "Quelle (Dateiname)", "Kategorie", "Original-Wortlaut (Freitext)"]


def test_weekly_stream_counts_late_lines_in_their_week(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.01")
    rows = read_table(spark, tables, "survey_rows")
    src, out, ckpt = str(scratch_dir / "src"), str(scratch_dir / "out"), str(scratch_dir / "ckpt")
    rows.where(F.col("received_at") >= F.lit("2025-06-01")).write.parquet(src)
    jobs.run_weekly_volume(spark, src, out, ckpt)
    # Lines from earlier weeks arrive after the stream has moved on, then the stream resumes.
    rows.where(F.col("received_at") < F.lit("2025-06-01")).write.mode("append").parquet(src)
    final = jobs.run_weekly_volume(spark, src, out, ckpt)
    want = survey.weekly_volume(survey.model_input(survey.parsed_lines(rows)))
    cols = ["week_start", "form", "n_lines", "n_customers"]
    assert _rows(final, cols) == _rows(want, cols)


def test_stream_can_keep_running(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.01")
    out, ckpt = str(scratch_dir / "out"), str(scratch_dir / "ckpt")
    query = jobs.run_feedback_counts(spark, f"{tables}/backlog_items.parquet", out, ckpt, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = jobs.read_latest_version(spark, out)
    want = dashboard.counts_by(read_table(spark, tables, "backlog_items"), "customer")
    assert _rows(got, ["customer", "n"]) == _rows(want, ["customer", "n"])


def test_publish_catalog_table_and_markdown_reports(spark, scratch_dir):
    from vocalyst.functions.sales import rint_places
    from vocalyst.sources.publish import publish_table
    from vocalyst.sources.reports import read_markdown_files

    backlog = spark.createDataFrame([("Aheim", "Usability")], "Kunde string, `Kategorie (neu)` string")
    assert publish_table(backlog, "published_backlog") == 1
    assert spark.table("published_backlog").columns == ["Kunde", "Kategorie_neu"]
    with pytest.raises(PublishError):
        publish_table(spark.createDataFrame([], "Kunde string"), "published_backlog")
    assert spark.table("published_backlog").count() == 1  # the refused publication left the table as it was

    folder = scratch_dir / "reports"
    folder.mkdir()
    (folder / "Finaler_Report.md").write_text("# Top-5 Epics\nzwei Zeilen", encoding="utf-8")
    (folder / "notizen.txt").write_text("kein Bericht", encoding="utf-8")
    rows = read_markdown_files(spark, str(folder), "epics").collect()
    assert [(r.kind, r.markdown) for r in rows] == [("epics", "# Top-5 Epics\nzwei Zeilen")]

    import numpy as np

    values = [1.015, 92.5, 2.675, -0.125, 1234.565]
    nums = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in nums.select(rint_places("x", 2)).collect()] == [float(np.round(v, 2)) for v in values]


def test_documents_from_uploaded_csv_files(spark, scratch_dir):
    from vocalyst.plans.retrieval import documents

    # Two made-up uploads with different headers.
    (scratch_dir / "a.csv").write_text("customer;text\nAheim;Druck hakt\nBeheim;\n", encoding="utf-8")
    (scratch_dir / "b.csv").write_text("module;text;extra\nKarten;Zoom fehlt;1\n", encoding="utf-8")
    a = read_csv_lenient(spark, str(scratch_dir / "a.csv"))
    b = read_csv_lenient(spark, str(scratch_dir / "b.csv"))
    got = [r.content for r in documents(a, b).orderBy("row_id").collect()]
    assert got == [
        "Kunde/Modul: Aheim  | Feedback: Druck hakt",
        "Kunde/Modul: Beheim  | Feedback: ",
        "Kunde/Modul:  Karten | Feedback: Zoom fehlt",
    ]


def test_workbook_reader_with_repeated_and_blank_headers(spark, scratch_dir):
    import zipfile

    from vocalyst.sources.workbook import scan_workbooks

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    folder = scratch_dir / "books"
    folder.mkdir()
    # A made-up sheet: header "Kunde", blank, "Kunde" again, "Gesamt".
    with zipfile.ZipFile(folder / "doppelt.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        def cell(ref, text):
            return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   f'<row r="1">{cell("A1", "Kunde")}{cell("C1", "Kunde")}{cell("D1", "Gesamt")}</row>'
                   f'<row r="2">{cell("A2", "Aheim")}{cell("B2", "?")}{cell("C2", "Beheim")}{cell("D2", "5")}</row>'
                   "</sheetData></worksheet>")
    df = scan_workbooks(spark, str(folder))
    assert df.columns == ["source_file", "source_row", "Kunde", "Gesamt"]
    assert [tuple(r) for r in df.collect()] == [("doppelt.xlsx", 2, "Aheim", "5")]
