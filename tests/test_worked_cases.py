"""Hand-worked cases for the column expressions and the sales scoring, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vocalyst.functions.html import page_text
from vocalyst.functions.sales import customer_type, discount_percent, parse_decimal_comma
from vocalyst.functions.text import is_trivial_feedback, reply_category, reply_is_kept, reply_text, scrub_pii, ustrip
from vocalyst.plans import dashboard, survey, tickets


@pytest.mark.parametrize("name, expected", [
    ("DIÖZESE Aheim", "Bistum / Kirche"),
    ("Gemeinde Zwackel", "Zweckverband"),
    ("Muster AG Süd", "Privatwirtschaft (Firma)"),
    ("Muster AG", "Behörde/Orga (ohne Kürzel)"),
    ("VG Aheim", "Verwaltungsgemeinschaft (VG)"),
    ("Landratsamt Neustadt", "Landkreis (LRA)"),
    ("Gemeinde Neustadt", "Stadt"),
    ("Marktgemeinde Dedorf", "Marktgemeinde"),
    ("Gemeinde Altmarkt", "Gemeinde"),
    ("Markt\xa0Dedorf", "Behörde/Orga (ohne Kürzel)"),  # a no-break space is not a space
    (None, "Behörde/Orga (ohne Kürzel)"),
])
def test_customer_type(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(customer_type("n")).first()[0] == expected


@pytest.mark.parametrize("raw, parsed, pct", [
    ("0,25", 0.25, 25.0), ("1", 1.0, 100.0), ("1,5", 1.5, 1.5), ("-5", -5.0, -500.0), ("1.234", 1.234, 1.234),
    ("1.234,56", 0.0, 0.0), ("15%", 0.0, 0.0), ("1d", 0.0, 0.0), ("nan", 0.0, 0.0), (None, 0.0, 0.0),
    ("", 0.0, 0.0), (" 12", 0.0, 0.0), ("+3", 3.0, 3.0), ("5.", 5.0, 5.0), (".5", 0.5, 50.0), ("12\n", 0.0, 0.0),
])
def test_numbers(spark, raw, parsed, pct):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(parse_decimal_comma("v").cast("double"), discount_percent("v").cast("double")).first()
    assert (got[0], got[1]) == (parsed, pct)


@pytest.mark.parametrize("raw, expected", [
    # addresses, numbers and IBANs below are made up for the test
    ("an jörg.m@example.org bitte", "an [EMAIL ENTFERNT] bitte"),
    ("a+b@example.org", "a+[EMAIL ENTFERNT]"),
    ("Tel 089 1234567 bitte", "Tel [TELEFON ENTFERNT]bitte"),
    ("+49891234567", "[TELEFON ENTFERNT]"),
    ("+49 89 1234567", "+49 89 1234567"),
    ("am 01/02/2024", "am [TELEFON ENTFERNT]"),
    ("DE11 2222 3333 4444 5555 66", "[IBAN ENTFERNT]"),
    ("DE11220344445555666677", "DE1122[TELEFON ENTFERNT]"),
])
def test_redaction(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(scrub_pii("t")).first()[0] == expected


@pytest.mark.parametrize("raw, kept", [
    ("  Alles Gut ", False), ("KEINE", False), ("lahm", False), ("Zäher", True), ("Alles gut!", True),
])
def test_trivial_feedback(spark, raw, kept):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(~is_trivial_feedback(ustrip("t"))).first()[0] is kept


def test_strip_matches_python(spark):
    texts = [" \t x y \xa0", "　 a\u001c", "� b ", "", "​z​"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(ustrip("t")).collect()] == [t.strip() for t in texts]


@pytest.mark.parametrize("reply, kept, category, text", [
    ("KATEGORIE: Usability | TEXT: Menü zu tief.", True, "Usability", "Menü zu tief."),
    ("KATEGORIE: [Usability] | TEXT: a | b", True, "[Usability]", "a"),
    ("IRRELEVANT | x", True, "IRRELEVANT", "x"),
    ("IRRELEVANT", False, None, None),
    ("  IRRELEVANT \n", False, None, None),
    ("Usability: Menü zu tief.", False, None, None),
    ("kategorie: Usability | TEXT: x", True, "kategorie: Usability", "x"),
])
def test_reply_parsing(spark, reply, kept, category, text):
    df = spark.createDataFrame([(reply,)], "r string")
    k = reply_is_kept("r")
    got = df.select(k, F.when(k, reply_category("r")), F.when(k, reply_text("r"))).first()
    assert tuple(got) == (kept, category, text)


def test_html_text():
    page = '<title>T</title><script>x="</p>"</script><p>A &amp; <b>B</b>C</p><!-- n -->'
    assert page_text(page.encode()) == "T A & B C"
    assert page_text(b"<p>a\xff b</p>") == "a b"  # invalid bytes are dropped
    assert page_text("<!DOCTYPE html><style>p{}</style><p> x &middot; y </p>") == "x · y"


def test_module_and_file_name(spark):
    files = spark.createDataFrame(
        [("a.html", b"<p>x</p>"), ("Karten/Druck/b.HTML", b"<p>y</p>"), ("c.htm", b"<p>z</p>"),
         ("_d.Html", b"<p>w</p>")],
        "path string, content binary",
    )
    got = {r.path: (r.module, r.file_name) for r in tickets.page_texts(files).collect()}
    assert got == {"a.html": ("Hauptordner", "a.html"), "Karten/Druck/b.HTML": ("Karten/Druck", "b.HTML"),
                   "_d.Html": ("Hauptordner", "_d.Html")}


def test_ticket_length_measured_after_redaction(spark):
    pages = spark.createDataFrame(
        [("a", "m", "a", "x" * 19), ("b", "m", "b", "y" * 20), ("c", "m", "c", "Mail a@b.de"),  # made-up address
         ("d", "m", "d", "z" * 3001)],
        "path string, module string, file_name string, text string",
    )
    got = {r.path: r.text for r in tickets.ticket_inputs(pages).collect()}
    assert set(got) == {"b", "c", "d"}
    assert got["c"] == "Mail [EMAIL ENTFERNT]" and len(got["d"]) == 3000


def test_drill_down_value_with_quotes(spark):
    backlog = spark.createDataFrame(
        [(1, "O'Aheim\\Nord", "x"), (2, "Stadt Nordhafen ", "y"), (3, "Stadt Nordhafen", "z"), (4, None, "w")],
        "row_no long, customer string, text string",
    )
    assert [r.row_no for r in dashboard.drill_down(backlog, "customer", "O'Aheim\\Nord", []).collect()] == [1]
    assert [r.row_no for r in dashboard.drill_down(backlog, "customer", "Stadt Nordhafen", []).collect()] == [3]
    assert dashboard.drill_down(backlog, "customer", "", []).count() == 0
    assert dashboard.drill_down(backlog, "customer", None, []).count() == 0


def test_survey_lenient_and_parsed(spark):
    # made-up survey export lines
    rows = [
        ("f.csv", 1, "A", ["k", "d", "r", "t"]), ("f.csv", 2, "A", ["Aheim", "1.1.", "2", " Gut so "]),
        ("f.csv", 2, "A", ["Aheim", "1.1.", "2", " Gut so "]), ("f.csv", 3, "A", ["Beheim", ""]),
        ("f.csv", 4, "A", ["Cedorf", "", "", "zu lang", "extra"]), ("g.csv", 2, "A", ["x", "", "", "ohne Kopf"]),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no long, form string, fields array<string>")
    lenient = {(r.source_file, r.line_no): r["values"] for r in survey.lenient_lines(df).collect()}
    assert lenient == {("f.csv", 2): ["Aheim", "1.1.", "2", " Gut so "], ("f.csv", 3): ["Beheim", None, None, None]}
    parsed = df.withColumn("received_at", F.current_timestamp())
    got = {(r.source_file, r.line_no): (r.customer, r.text) for r in survey.parsed_lines(parsed).collect()}
    assert got == {("f.csv", 2): ("Aheim", "Gut so"), ("f.csv", 4): ("Cedorf", "zu lang"),
                   ("g.csv", 2): ("x", "ohne Kopf")}


def test_utc_calendar_ignores_the_session_zone(spark):
    import datetime as dt

    from vocalyst.functions.calendar import utc_hour, utc_month, utc_week_start

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1736035200 + 23 * 3600 + 1800,)], "s long").select(
            F.timestamp_seconds("s").alias("t")
        )  # 2025-01-05 23:30 UTC, a Sunday; already Monday in Kolkata
        row = df.select(utc_week_start("t").alias("w"), utc_month("t").alias("m"),
                        F.unix_seconds(utc_hour("t")).alias("h")).first()
        assert row.w == dt.date(2024, 12, 30) and row.m == dt.date(2025, 1, 1)
        assert row.h == 1736035200 + 23 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
