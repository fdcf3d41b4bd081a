"""A row-at-a-time Python reading of decoded workbook rows, written from the rules.

Used only as an independent check of the Spark workbook build on small tables.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from closebook.config import (AMOUNT_FIELDS, CLOSED_STAGES, DATE_FIELDS, PENDING_STAGES, REQUIRED_HEADERS,
                              TEXT_FIELDS, WON_STAGES, field_headers)

Q = Decimal("0.000001")


def truthy(cell) -> bool:
    if cell is None or cell["text"] is None or cell["text"] == "":
        return False
    if cell["kind"] == "number":
        try:
            return float(cell["text"]) != 0
        except ValueError:
            return True
    if cell["kind"] == "boolean":
        return cell["text"].strip().lower() not in ("false", "0")
    return True


def text(cell):
    return cell["text"].strip() if truthy(cell) else None


def amount(cell) -> Decimal:
    if cell is None or cell["text"] is None:
        return Decimal(0).quantize(Q)
    if cell["kind"] == "boolean":
        return Decimal(1 if cell["text"].strip().lower() in ("true", "1") else 0).quantize(Q)
    s = cell["text"].strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return Decimal(0).quantize(Q)
    try:
        v = Decimal(s)
    except InvalidOperation:
        return Decimal(0).quantize(Q)
    if not math.isfinite(float(v)) or abs(v) >= Decimal(10) ** 14:
        return Decimal(0).quantize(Q)
    return v.quantize(Q, rounding=ROUND_HALF_UP)


def day(cell):
    if cell is None or cell["text"] is None or cell["kind"] in ("number", "boolean"):
        return None
    head = cell["text"][:10]
    for pat, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")):
        m = re.fullmatch(pat, head)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c, a, b)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


def load(tables_dir: str):
    return pq.read_table(f"{tables_dir}/sheet_rows.parquet").to_pylist()


def files(rows, sheets):
    by_file: dict[str, dict] = {}
    for r in rows:
        f = by_file.setdefault(r["file"], {"upload_id": r["upload_id"], "sheets": {}})
        f["sheets"].setdefault(r["sheet"], []).append(r)
    out = {}
    for name, f in by_file.items():
        data = sorted(s for s in f["sheets"] if s in sheets)
        sheet = data[-1] if data else None
        positions = {}
        if sheet:
            for r in f["sheets"][sheet]:
                if r["row_no"] == 1:
                    for i, c in enumerate(r["cells"]):
                        if c is not None and c["text"] is not None:
                            positions[c["text"].strip()] = i
        missing = sorted(h for h in REQUIRED_HEADERS if h not in positions) if sheet else []
        status = "missing_sheet" if sheet is None else ("missing_columns" if missing else "loaded")
        rows_in = sum(1 for r in f["sheets"].get(sheet, []) if r["row_no"] >= 2) if sheet else 0
        out[name] = dict(upload_id=f["upload_id"], sheet=sheet, positions=positions, missing=missing,
                         status=status, rows=f["sheets"].get(sheet, []) if sheet else [], rows_in=rows_in)
    return out


def deal_rows(tables_dir: str, sheets=("2025 Data", "2026 Data"), cutoff=dt.date(2026, 6, 15)):
    """Dicts of the deal rows each valid file yields, with file, upload_id and row_no."""
    headers = field_headers()
    out = []
    for name, f in files(load(tables_dir), sheets).items():
        if f["status"] != "loaded":
            continue
        for r in f["rows"]:
            if r["row_no"] < 2 or not any(truthy(c) for c in r["cells"]):
                continue
            cells = r["cells"]

            def cell(field):
                pos = f["positions"][headers[field]]
                return cells[pos] if pos < len(cells) else None
            stage = text(cell("stage"))
            eom = day(cell("eom"))
            if stage not in CLOSED_STAGES or eom is None or eom > cutoff:
                continue
            rec = {k: text(cell(k)) for k in TEXT_FIELDS}
            tier = rec["tier"]
            rec["tier"] = {"Enterprise": "Tier 1/2", "Non-Enterprise": "Tier 3"}.get(tier, tier) if tier else None
            if rec["fulfillment_channel"] == "#N/A":
                rec["fulfillment_channel"] = "Unknown"
            rec.update({k: day(cell(k)) for k in DATE_FIELDS})
            rec.update({k: amount(cell(k)) for k in AMOUNT_FIELDS})
            rec.update(is_closed_won=stage in WON_STAGES, is_closed_pending=stage in PENDING_STAGES,
                       data_source="flash", period=eom.replace(day=1), file=name,
                       upload_id=f["upload_id"], row_no=r["row_no"])
            out.append(rec)
    return out
