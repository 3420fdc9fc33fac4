"""The workbook reader on hand-made sheets with every cell kind it handles."""

import datetime as dt
import io
import os
import zipfile

from pryframe.sources.workbook import read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheet_xml: str, shared: list[str], second_sheet: str | None = None) -> bytes:
    """Build a workbook whose first sheet is ``sheet_xml`` (listed second in the zip, to
    check that the reader follows the workbook's relationships)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", (
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="First" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
            "</sheets></workbook>"))
        z.writestr("xl/_rels/workbook.xml.rels", (
            f'<Relationships xmlns="{PKG}">'
            '<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>"))
        z.writestr("xl/worksheets/sheet1.xml", second_sheet or f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        si = "".join(shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{si}</sst>')
    return buf.getvalue()


# Made-up survey rows for the test.  Header order differs from the schema, the
# 'wave' column is absent, an error cell reads as NULL, C3 is skipped (sparse),
# row 4 is empty, a rich-text string joins its runs, dates come as serial numbers
# and as text, and one id is stored as text because it exceeds a double's exact range.
SHARED = [
    "<si><t>id</t></si>", "<si><t>when</t></si>", "<si><t>name</t></si>", "<si><t>ok</t></si>",
    "<si><r><t>Zo</t></r><r><t>ë</t></r></si>", "<si><t>453000000000002112</t></si>",
]
SHEET = (
    '<row r="1"><c r="A1" t="s"><v>2</v></c><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>'
    '<c r="D1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2"><v>7</v></c><c r="C2"><v>45292.5</v></c>'
    '<c r="D2" t="b"><v>1</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>plain</t></is></c><c r="B3" t="s"><v>5</v></c>'
    '<c r="D3" t="e"><v>#N/A</v></c></row>'
    '<row r="4"></row>'
    '<row r="5"><c r="B5" t="str"><v>9</v></c><c r="C5" t="inlineStr"><is><t>2024-03-01T08:00:00</t></is></c>'
    '<c r="D5" t="b"><v>0</v></c></row>'
)


def test_sheet_rows_follow_relationships_and_fill_gaps():
    rows = list(sheet_rows(_xlsx(SHEET, SHARED)))
    assert rows[0] == ["name", "id", "when", "ok"]
    assert rows[2] == ["plain", "453000000000002112", None, None]
    assert rows[3] == []


def test_read_workbooks_matches_by_header(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(os.path.join(folder, "nested"))
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(_xlsx(SHEET, SHARED))
    with open(os.path.join(folder, "nested", "b.xlsx"), "wb") as fh:
        fh.write(_xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"><v>1</v></c></row>', SHARED))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, folder, "id bigint, name string, when timestamp, ok boolean, wave int")
    rows = sorted((r["id"], r["name"], r["when"], r["ok"], r["wave"]) for r in df.collect())
    assert rows == [
        (1, None, None, None, None),
        (7, "Zoë", dt.datetime(2024, 1, 1, 12, 0), True, None),
        (9, None, dt.datetime(2024, 3, 1, 8, 0), False, None),
        (453000000000002112, "plain", None, None, None),
    ]
    assert {os.path.basename(p) for p in df.select("source_file").distinct().toPandas()["source_file"]} == {"a.xlsx", "b.xlsx"}
