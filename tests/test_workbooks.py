"""Workbook decoding: made-up .xlsx files written from decoded rows decode back to them."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq

from closebook.sources.workbooks import read_workbooks
from tests.xlsx_writer import write_workbook


def _trim(cells):
    cells = list(cells or [])
    while cells and cells[-1] is None:
        cells.pop()
    out = []
    for c in cells:
        if c is None:
            out.append(None)
        elif c["kind"] == "date":
            out.append(("date", c["text"][:10]))
        else:
            out.append((c["kind"], c["text"]))
    return tuple(out)


def test_workbooks_round_trip(spark, small_dir, tmp_path):
    rows = pq.read_table(f"{small_dir}/sheet_rows.parquet").to_pylist()
    by_file = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows:
        by_file[r["file"]][r["sheet"]].append((r["row_no"], r["cells"]))
    chosen = sorted(by_file)[:6]
    expected = set()
    stamp = dt.datetime(2026, 2, 4, 15, 30, tzinfo=dt.timezone.utc).timestamp()
    for i, name in enumerate(chosen):
        path = os.path.join(tmp_path, f"upload-{i}.xlsx")
        write_workbook(path, {s: sorted(v, key=lambda x: x[0]) for s, v in by_file[name].items()})
        os.utime(path, (stamp, stamp))
        for sheet, sheet_rows in by_file[name].items():
            last = max(n for n, _ in sheet_rows)
            present = {n: c for n, c in sheet_rows}
            for n in range(last + 1):
                expected.add((f"upload-{i}.xlsx", sheet, n, _trim(present.get(n))))
    decoded = read_workbooks(spark, str(tmp_path)).collect()
    got = {(os.path.basename(r["file"]), r["sheet"], r["row_no"], _trim(r["cells"])) for r in decoded}
    assert got == expected
    assert {r["upload_id"] for r in decoded} == {202602041530}


def test_date_serials_in_both_systems():
    from closebook.sources.workbooks import _serial_to_text
    assert _serial_to_text("45688", False) == "2025-01-31"
    assert _serial_to_text("45688.5", False) == "2025-01-31 12:00:00"
    assert _serial_to_text("0", True) == "1904-01-01"
    assert _serial_to_text("59", False) == "1900-02-28"
    assert _serial_to_text("99999999", False) is None
    assert _serial_to_text("inf", False) is None
