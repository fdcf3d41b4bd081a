"""Decode uploaded ``.xlsx`` workbooks into sheet rows, on the executors.

``read_workbooks`` lists the files with Spark's ``binaryFile`` source and decodes each
workbook inside ``mapInArrow``: a workbook cannot be split, so parallelism comes from
the number of files, and each task yields bounded Arrow batches of rows. The result has
the decoded sheet-row shape the workbook build reads::

    file, upload_id, modified_at, sheet, row_no, cells array<struct<kind, text>>

Cells keep their kind (text, number, boolean, date, error) because the cleaning rules
treat numbers and text differently. Cached formula results are used, never formulas.
Date cells are recognised from their number format and written as ISO text (with the
time when it is not midnight), in either of Excel's two date systems.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import accumulate, chain, islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROWS_SCHEMA = (
    "file string, upload_id bigint, modified_at timestamp, sheet string, row_no int, "
    "cells array<struct<kind:string,text:string>>"
)
BATCH_ROWS = 4096

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
# Full names are found several times faster than prefixed ones.
_CELL, _VALUE, _INLINE = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is"))
_EMPTY = (None, None)
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Built-in number formats that display dates or times.
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_ARROW_SCHEMA = pa.schema([
    ("file", pa.string()), ("upload_id", pa.int64()), ("modified_at", pa.timestamp("us", tz="UTC")),
    ("sheet", pa.string()), ("row_no", pa.int32()),
    ("cells", pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))),
])


@functools.cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date when it has date tokens outside quotes and brackets."""
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return re.search(r"[ymdhs]", cleaned) is not None and re.search(r"[0#?]", cleaned) is None


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            out.add(i)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, si in ET.iterparse(zf.open("xl/sharedStrings.xml")):
        if si.tag.endswith("}si"):
            out.append("".join(t.text or "" for t in si.iter() if t.tag.endswith("}t")))
            si.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether dates use the 1904 system."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.iterfind("m:sheets/m:sheet", _NS):
        target = targets[s.get(f"{{{_REL_NS}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out, date1904


def _serial_to_text(value: str, date1904: bool) -> str | None:
    """Date and time of a serial number, or None if it stands for no day of the calendar."""
    try:
        return _moment_text(float(value), date1904)
    except (ValueError, OverflowError):
        return None


def _moment_text(serial: float, date1904: bool) -> str:
    if date1904:
        base = dt.datetime(1904, 1, 1)
    else:
        # The 1900 system counts a nonexistent 29 February 1900 (serial 60).
        base = dt.datetime(1899, 12, 30) if serial >= 61 else dt.datetime(1899, 12, 31)
    moment = base + dt.timedelta(days=serial)
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    return moment.date().isoformat() if moment.time() == dt.time(0) else moment.isoformat(sep=" ")


def _cell(c: ET.Element, strings: list[str], date_styles: set[int], date1904: bool) -> tuple[str | None, str | None]:
    """``(kind, text)`` of a cell, both null if it is empty."""
    t = c.get("t", "n")
    v = c.find(_VALUE)
    value = v.text if v is not None else None
    if t == "inlineStr":
        is_ = c.find(_INLINE)
        text = "".join(x.text or "" for x in is_.iter() if x.tag.endswith("}t")) if is_ is not None else ""
        return "text", text
    if value is None:
        return _EMPTY
    if t == "s":
        return "text", strings[int(value)]
    if t == "str":
        return "text", value
    if t == "b":
        return "boolean", "true" if value.strip() in ("1", "true") else "false"
    if t == "e":
        return "error", value
    if t == "d":
        return "date", value.replace("T", " ").removesuffix(" 00:00:00")
    if int(c.get("s", "0")) in date_styles:
        text = _serial_to_text(value, date1904)
        if text is not None:
            return "date", text
    return "number", value


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, list]]:
    """Yield ``(sheet, row_no, cells)`` for every row of every sheet, skipped rows included.

    Each cell is a pair ``(kind, text)``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        date_styles = _date_styles(zf)
        sheets, date1904 = _sheets(zf)
        for name, path in sheets:
            next_row = 0
            with zf.open(path) as part:
                for _, row in ET.iterparse(part):
                    if not row.tag.endswith("}row"):
                        continue
                    r = int(row.get("r")) - 1 if row.get("r") else next_row
                    while next_row < r:  # rows the sheet skips are empty rows
                        yield name, next_row, []
                        next_row += 1
                    cells: list = []
                    for c in row.findall(_CELL):
                        ref = c.get("r")
                        if ref:
                            col = _column_index(ref.rstrip("0123456789"))
                            if col > len(cells):
                                cells.extend([_EMPTY] * (col - len(cells)))
                        cells.append(_cell(c, strings, date_styles, date1904))
                    yield name, r, cells
                    next_row = r + 1
                    row.clear()


def _cell_lists(rows: list[list]) -> pa.ListArray:
    """The cells of some rows as one column; built flat, without an object per cell."""
    flat = list(chain.from_iterable(rows))
    kinds, texts = (pa.array(x, pa.string()) for x in (zip(*flat) if flat else ((), ())))
    cells = pa.StructArray.from_arrays([kinds, texts], ["kind", "text"], mask=kinds.is_null())
    return pa.ListArray.from_arrays(pa.array(accumulate(map(len, rows), initial=0), pa.int32()), cells)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, mtime, content in zip(batch.column("path").to_pylist(), batch.column("modificationTime").to_pylist(),
                                        batch.column("content")):
            upload_id = int(mtime.strftime("%Y%m%d%H%M"))
            rows = decode_workbook(content.as_py())
            while part := list(islice(rows, BATCH_ROWS)):
                sheets, numbers, cells = zip(*part)
                columns = [[path] * len(part), [upload_id] * len(part), [mtime] * len(part), sheets, numbers]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)), _cell_lists(cells)],
                    _ARROW_SCHEMA.names)


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx", relative: bool = False) -> DataFrame:
    """Decoded sheet rows of every workbook under ``path`` matching ``glob``.

    ``upload_id`` is the file's modification time as ``yyyyMMddHHmm``, so a later upload
    has a larger id. With ``relative``, ``file`` is the path below ``path`` (as uploads are
    named in an inbox) rather than the full URI.
    """
    # Ship the decoder with the task (it needs only the standard library and pyarrow), so
    # executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    rows = files.select("path", "modificationTime", "content").mapInArrow(_decode_batches, SHEET_ROWS_SCHEMA)
    if relative:
        root = path.rstrip("/").removeprefix("file:") + "/"
        rows = rows.withColumn("file", F.substring_index(F.col("file"), root, -1))
    return rows
