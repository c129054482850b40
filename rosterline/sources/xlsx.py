"""Reading the first sheet of an ``.xlsx`` workbook with the standard library.

An ``.xlsx`` file is a zip archive of XML parts: ``xl/workbook.xml`` lists
the sheets, ``xl/_rels/workbook.xml.rels`` maps each sheet to its part,
``xl/sharedStrings.xml`` holds the shared string table, and each sheet part
holds ``<row r="N"><c r="B2" t="s"><v>7</v></c>...</row>`` elements. Only
what a roster needs is read: cell texts and numbers of the first sheet.
This runs inside Spark tasks, one workbook at a time.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


class UnreadableWorkbook(Exception):
    """The content is not a readable workbook."""


def column_index(ref: str) -> int:
    """0-based column index of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def number_text(raw: str) -> str:
    """A numeric cell as text: a whole number without decimals ('2021.0'
    and '2.021E3' give '2021'), any other number as Python prints it."""
    try:
        d = Decimal(raw.strip())
    except InvalidOperation:
        return raw
    if d.is_finite() and d == d.to_integral_value():
        return str(int(d))
    return str(float(d))


def _text_of(elem) -> str:
    """Text of a string item: its own <t>, or the <t> of each rich-text run
    <r>; phonetic runs (<rPh>) are not part of the value."""
    parts = []
    for child in elem:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            t = child.find(_MAIN + "t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find(_MAIN + "sheets")
    if sheets is None or len(sheets) == 0:
        raise UnreadableWorkbook("workbook has no sheets")
    rid = sheets[0].get(_REL + "id")
    target = None
    try:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(_PKG_REL + "Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                break
    except KeyError:
        target = None
    if target is None:
        target = "worksheets/sheet1.xml"
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _elements(z: zipfile.ZipFile, part: str, parent: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` directly under the first ``parent`` of an XML part, read
    one by one and forgotten after use. The part is read to its end, so that damage
    anywhere in it is found."""
    with z.open(part) as stream:
        path: list[ET.Element] = []
        found = None
        for event, elem in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                path.append(elem)
                if found is None and elem.tag == parent:
                    found = elem
                continue
            path.pop()
            if path and path[-1] is found:
                if elem.tag == tag:
                    yield elem
                found.clear()
            elif found not in path:
                elem.clear()
                if path:
                    path[-1].clear()


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text_of(si) for si in _elements(z, "xl/sharedStrings.xml", _MAIN + "sst", _MAIN + "si")]


def _cell_text(c, shared: list[str]) -> str | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(_MAIN + "is")
        return _text_of(is_) if is_ is not None else None
    v = c.find(_MAIN + "v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    if t == "n":
        return number_text(v.text)
    if t == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return v.text  # 'str' (formula result), 'e' (error text), 'd' (ISO date)


def _rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _first_sheet_part(z)
        shared = _shared_strings(z)
        last = 0
        for row in _elements(z, part, _MAIN + "sheetData", _MAIN + "row"):
            number = int(row.get("r")) if row.get("r") else last + 1
            if number <= last:
                raise UnreadableWorkbook(f"row {number} comes after row {last}")
            cells: dict[int, str] = {}
            col = -1
            for c in row.iter(_MAIN + "c"):
                ref = c.get("r")
                col = column_index(ref) if ref else col + 1
                text = _cell_text(c, shared)
                if text is not None:
                    cells[col] = text
            last = number
            yield number, cells


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of the first sheet in order: the 1-based row number and the cell
    texts by 0-based column, numbers already formatted.

    Raises ``UnreadableWorkbook``, perhaps after some rows, for anything that is
    not a readable workbook (not a zip, truncated, a damaged or encrypted member, an
    unknown compression, bad XML, rows out of order)."""
    try:
        yield from _rows(content)
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, KeyError, ET.ParseError, ValueError, IndexError,
            EOFError, OSError, RuntimeError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc
