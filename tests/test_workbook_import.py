"""Import of contract workbooks with differing headers; the workbooks are made up for these tests."""

from __future__ import annotations

import io
import zipfile

from vocalyst.plans import workbooks
from vocalyst.sources.tables import read_table

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(rows: str, shared: str = "", cut: str = "") -> bytes:
    """A workbook whose first sheet is the second part; ``cut`` stands where the sheet should end."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets><sheet name="A" sheetId="1" r:id="r2"/>'
                                      f'<sheet name="Archiv" sheetId="2" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/>'
                   "</Relationships>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData>{rows}{cut or '</sheetData></worksheet>'}")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{shared}</sst>")
    return out.getvalue()


def text_row(number: int, *values: str | None) -> str:
    cells = "".join(f'<c r="{"ABCDEFGH"[i]}{number}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(values) if v is not None)
    return f'<row r="{number}">{cells}</row>'


HEADERS = text_row(1, "KUNDE ", "Umsatz", "Rabatt in Prozent", "Artikelgruppe", "Pos.")


def run(spark, scratch_dir, files: dict[str, bytes]):
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    return workbooks.import_workbooks(table, str(scratch_dir / "lines"), str(scratch_dir / "aside"))


def test_each_workbook_binds_its_own_headers(spark, scratch_dir):
    shared = "<si><t>Stadt Aheim</t></si><si><r><t>Karten</t></r><r><t xml:space='preserve'> groß</t></r><rPh><t>x</t></rPh></si>"
    cells = ('<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3"><f>1+1</f><v>1.5E3</v></c><c r="C3"><v>0.07</v></c>'
             '<c r="D3" t="s"><v>1</v></c><c r="E3"><v>7</v></c></row><row r="4"/><row r="5"><c r="A5"/></row>')
    other = text_row(1, "Artikelbezeichnung", "Prozent", "Gesamt", "Name des Kunden") + text_row(2, "Druck", "12,5", "1234,56", None)
    lines, aside = run(spark, scratch_dir, {"a.xlsx": book(HEADERS + cells + text_row(9, None, "15%"), shared), "b.xlsx": book(other)})
    assert aside.count() == 0
    assert "customer" not in lines.columns
    assert sorted(tuple(r) for r in lines.collect()) == [
        ("a.xlsx", 3, "Stadt", "Karten groß", 1500.0, 7.0, True),
        ("a.xlsx", 9, "Behörde/Orga (ohne Kürzel)", None, 0.0, 0.0, False),
        ("b.xlsx", 2, "Behörde/Orga (ohne Kürzel)", "Druck", 1234.56, 12.5, False)]


def test_unusable_workbooks_are_set_aside_with_their_reason(spark, scratch_dir):
    many = "".join(text_row(n, "Stadt A", "1", "2", "x") for n in range(2, 7000))
    lines, aside = run(spark, scratch_dir, {
        "cut.xlsx": book(HEADERS)[:200], "empty.xlsx": b"", "roles.xlsx": book(text_row(1, "Kunde", "Gesamt") + text_row(2, "A", "1")),
        "damaged.xlsx": book(HEADERS + many, cut="<row"), "blank.xlsx": book(""), "good.xlsx": book(HEADERS + text_row(2, "Stadt B", "5"))})
    reasons = {r.path: r.reason for r in aside.collect()}
    assert set(reasons) == {"cut.xlsx", "empty.xlsx", "roles.xlsx", "damaged.xlsx", "blank.xlsx"}
    assert reasons["roles.xlsx"].endswith("discount, article")
    assert [r.path for r in lines.collect()] == ["good.xlsx"]


def test_stored_workbooks(spark, data_root):
    tables = str(data_root / "sf0.01")
    lines = workbooks.contract_workbook_import(spark, tables)
    assert lines.groupBy("path", "sheet_row").count().where("count > 1").count() == 0
    assert 0 < lines.select("path").distinct().count() < read_table(spark, tables, "contract_workbooks").count()
    assert lines.where("revenue > 0 and article is not null and has_position").count() > 100
