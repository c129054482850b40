"""Workbook decoding: workbooks are built here with zipfile, cell by cell.

The roster contents are made up for the test.
"""

import io
import tracemalloc
import zipfile
from datetime import datetime, timezone
from xml.sax.saxutils import escape

import pytest

from rosterline.schema import SHEET_HEADERS
from rosterline.sources import workbooks
from rosterline.sources.xlsx import UnreadableWorkbook, column_index, first_sheet_rows, number_text

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col_letter(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def sheet_xml(rows, shared):
    """rows: list of (row number, list of cell values or None); strings
    become shared strings, ('inline', text) inline strings, numbers numbers."""
    out = [f'<worksheet {NS}><sheetData>']
    for r, cells in rows:
        out.append(f'<row r="{r}">')
        for i, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{col_letter(i)}{r}"
            if isinstance(v, tuple):
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v[1])}</t></is></c>')
            elif isinstance(v, str):
                if v not in shared:
                    shared.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook(rows, second_sheet=None):
    shared = []
    sheet1 = sheet_xml(rows, shared)
    sheet2 = sheet_xml(second_sheet or [], shared)
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>'
                   '<sheet name="Roster" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}</sst>')
    return buf.getvalue()


def row_values(headers, **values):
    by_header = {"HCP Full Name": "name", "Year": "year", "CME name": "title", "Sponsor": "sponsor",
                 "NPI": "npi", "Topic": "topic", "Role": "role"}
    return [values.get(by_header.get(h, ""), None) for h in headers]


REQUIRED = [h for h in SHEET_HEADERS if h not in
            ("NPI", "Notes", "Prof or Assoc Prof etc", "Completed by", "Source Link for HCP Affiliation and Bio")]


def test_helpers():
    assert column_index("A1") == 0 and column_index("AB12") == 27
    assert number_text("2021") == "2021" and number_text("2021.0") == "2021"
    assert number_text("1836869218") == "1836869218" and number_text("3.5") == "3.5"


def test_unreadable_contents():
    with pytest.raises(UnreadableWorkbook):
        list(first_sheet_rows(b"Faculty list, see attached"))
    good = workbook([(1, ["HCP Full Name"])])
    with pytest.raises(UnreadableWorkbook):
        list(first_sheet_rows(good[: len(good) // 2]))


def large_workbook(n, last=""):
    """A roster of ``n`` rows with numbers for names, and XML text after the last one."""
    content = workbook([(1, list(SHEET_HEADERS))])
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if name.endswith("sheet1.xml"):
                rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="C{i}"><v>7</v></c></row>' for i in range(2, n + 2))
                text = text.replace("</sheetData>", rows + last + "</sheetData><hyperlinks><hyperlink/></hyperlinks>")
            new.writestr(name, text)
    return out.getvalue()


def test_a_large_sheet_is_read_in_bounded_memory():
    content = large_workbook(60_000)
    tracemalloc.start()
    n = sum(r["hcp_full_name"] == str(r["sheet_row"]) for r in workbooks.decode_file("a", 0, content, held_rows=500)
            if r["kind"] == "row")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 60_000 and peak < 5_000_000


def test_rows_are_the_same_held_or_read_again():
    content = large_workbook(40)
    held, again = (list(workbooks.decode_file("a", 0, content, held_rows=n)) for n in (1000, 7))
    assert held == again and len(held) == 41


@pytest.mark.parametrize("last", ["<row", '<row r="3"/>', '<row><c t="s"><v>999</v></c></row>'])
def test_a_fault_behind_many_rows_leaves_no_row(last):
    records = list(workbooks.decode_file("a", 0, large_workbook(50, last), held_rows=10))
    assert [(r["kind"], r["status"]) for r in records] == [("file", "unreadable")]


def test_decode_cases(spark):
    headers_a = list(SHEET_HEADERS)
    headers_b = list(reversed(REQUIRED)) + ["Extra column"]
    wb_a = workbook(
        [(1, headers_a),
         (2, row_values(headers_a, name="Ann Lee", year=2021, title="Lung Update", sponsor="Acme",
                        npi=1000000001, topic="Lung", role="Chair")),
         (3, row_values(headers_a, name=("inline", " Kim  Roe "), year="N/A", title="Skin forum",
                        sponsor="Beta", topic="Skin", role="Faculty")),
         (5, [None] * len(headers_a))],
        second_sheet=[(1, ["Ignored"]), (2, ["nothing"])])
    wb_b = workbook([(1, headers_b),
                     (2, row_values(headers_b, name="Sam Roe", year="2020.0", title="x", sponsor="y",
                                    topic="z"))])
    wb_missing = workbook([(1, [h for h in SHEET_HEADERS if h != "Sponsor"])])
    t = datetime(2024, 1, 2, tzinfo=timezone.utc)
    files = spark.createDataFrame(
        [("landing/cme/2024/01/a.xlsx", t, len(wb_a), wb_a),
         ("landing/cme/2024/01/b.xlsx", t, len(wb_b), wb_b),
         ("landing/cme/2024/01/c.xlsx", t, len(wb_missing), wb_missing),
         ("landing/cme/readme.txt", t, 5, b"hello"),
         ("landing/cme/2024/01/d.xlsx", t, 100, wb_a[:100])],
        "path string, landed_at timestamp, size_bytes long, content binary")
    decoded = workbooks.decode_workbooks(files, partitions=3).cache()

    rows = {(r.path, r.sheet_row): r for r in workbooks.folder_scan(decoded).collect()}
    assert set(rows) == {("landing/cme/2024/01/a.xlsx", 2), ("landing/cme/2024/01/a.xlsx", 3),
                         ("landing/cme/2024/01/b.xlsx", 2)}
    first = rows[("landing/cme/2024/01/a.xlsx", 2)]
    assert (first.hcp_full_name, first.year, first.npi, first.role) == ("Ann Lee", "2021", "1000000001", "Chair")
    second = rows[("landing/cme/2024/01/a.xlsx", 3)]
    assert second.hcp_full_name == " Kim  Roe " and second.year is None and second.credential is None
    third = rows[("landing/cme/2024/01/b.xlsx", 2)]
    assert third.year == "2020.0" and third.npi is None and third.hcp_full_name == "Sam Roe"

    q = {r.path: (r.reason, r.missing) for r in workbooks.quarantine(decoded).collect()}
    assert q == {"landing/cme/2024/01/c.xlsx": ("missing_header", ["Sponsor"]),
                 "landing/cme/readme.txt": ("unreadable", None),
                 "landing/cme/2024/01/d.xlsx": ("unreadable", None)}

    drift = {r.path: (r.headers, r.unknown, r.absent) for r in workbooks.header_drift(decoded).collect()}
    assert set(drift) == {"landing/cme/2024/01/a.xlsx", "landing/cme/2024/01/b.xlsx",
                          "landing/cme/2024/01/c.xlsx"}
    assert drift["landing/cme/2024/01/a.xlsx"] == (headers_a, [], [])
    b_headers, b_unknown, b_absent = drift["landing/cme/2024/01/b.xlsx"]
    assert b_headers == headers_b and b_unknown == ["Extra column"]
    assert b_absent == [h for h in SHEET_HEADERS if h not in REQUIRED]
    assert drift["landing/cme/2024/01/c.xlsx"][2] == ["Sponsor"]


def test_landing_folder_through_binary_file_source(spark, tmp_folder):
    import os
    headers = list(SHEET_HEADERS)
    for name, person in [("a.xlsx", "Ann Lee"), ("b.xlsx", "Kim Roe")]:
        os.makedirs(f"{tmp_folder}/cme/2024/01", exist_ok=True)
        with open(f"{tmp_folder}/cme/2024/01/{name}", "wb") as fh:
            fh.write(workbook([(1, headers), (2, row_values(headers, name=person, title="t", sponsor="s",
                                                             topic="x", year=2020))]))
    files = workbooks.read_landing_folder(spark, tmp_folder, glob="*.xlsx")
    rows = workbooks.folder_scan(workbooks.decode_workbooks(files))
    assert sorted(r.hcp_full_name for r in rows.collect()) == ["Ann Lee", "Kim Roe"]


def test_union_of_sheet_frames_aligns_by_name(spark):
    from rosterline.sources.tables import union_sheet_frames
    a = spark.createDataFrame([(1, "Ann", "MD")], "row_id long, hcp_full_name string, credential string")
    b = spark.createDataFrame([("Kim", 2)], "hcp_full_name string, row_id long")
    got = sorted(map(tuple, union_sheet_frames([a, b]).collect()))
    assert got == [(1, "Ann", "MD"), (2, "Kim", None)]
