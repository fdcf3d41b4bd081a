"""Writes minimal .xlsx workbooks from decoded sheet rows, to test decoding by round trip.

The workbooks it writes are made up for the tests; they only carry the cells given.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _serial(text: str) -> str:
    d = dt.date.fromisoformat(text[:10])
    return str((d - dt.date(1899, 12, 30)).days)


def write_workbook(path: str, sheets: dict[str, list[tuple[int, list]]]) -> None:
    """``sheets`` maps a sheet name to ``(row_no, cells)`` pairs, cells as {kind, text} or None."""
    strings: list[str] = []
    index: dict[str, int] = {}
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for row_no, cells in rows:
            xml_cells = []
            for i, c in enumerate(cells):
                if c is None:
                    continue
                ref = f"{_col(i)}{row_no + 1}"
                kind, text = c["kind"], c["text"]
                if kind == "text":
                    if text not in index:
                        index[text] = len(strings)
                        strings.append(text)
                    xml_cells.append(f'<c r="{ref}" t="s"><v>{index[text]}</v></c>')
                elif kind == "number":
                    xml_cells.append(f'<c r="{ref}"><v>{escape(text)}</v></c>')
                elif kind == "boolean":
                    xml_cells.append(f'<c r="{ref}" t="b"><v>{1 if text.lower() == "true" else 0}</v></c>')
                elif kind == "error":
                    xml_cells.append(f'<c r="{ref}" t="e"><v>{escape(text)}</v></c>')
                elif kind == "date":
                    xml_cells.append(f'<c r="{ref}" s="1"><v>{_serial(text)}</v></c>')
            if xml_cells:
                xml_rows.append(f'<row r="{row_no + 1}">{"".join(xml_cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        write_frame(zf, list(sheets), strings)
        for name, body in parts.items():
            zf.writestr(name, body)


def write_frame(zf: zipfile.ZipFile, names: list[str], strings: Iterable[str]) -> None:
    """Everything but the sheets, which are ``xl/worksheets/sheet1.xml`` and so on in the order of ``names``."""
    workbook = (f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                + "".join(f'<sheet name="{escape(s)}" sheetId="{i}" r:id="rId{i}"/>' for i, s in enumerate(names, 1))
                + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                      for i in range(1, len(names) + 1)) + "</Relationships>")
    styles = (f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
              "</styleSheet>")
    shared = (f'<sst xmlns="{_MAIN}">'
              + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    zf.writestr("xl/workbook.xml", workbook)
    zf.writestr("xl/_rels/workbook.xml.rels", rels)
    zf.writestr("xl/styles.xml", styles)
    zf.writestr("xl/sharedStrings.xml", shared)
