"""Workbook quality reports against the row-at-a-time reading of the same rules."""

from __future__ import annotations

import collections
from decimal import Decimal

from closebook.functions.cells import is_unreadable_amount
from closebook.config import AMOUNT_FIELDS, DATE_FIELDS, PRODUCT_AMOUNT_FIELDS, field_headers
from closebook.plans import flash_jobs
from closebook.schemas import FLASH_COLUMNS
from tests import flash_bruteforce as bf
from tests.helpers import assert_same_rows


def _loaded_files(d):
    return {n: f for n, f in bf.files(bf.load(d), ("2025 Data", "2026 Data")).items() if f["status"] == "loaded"}


def test_cell_cleaning(spark, odd_dir):
    headers = field_headers()
    want = []
    for name, f in _loaded_files(odd_dir).items():
        for r in f["rows"]:
            if r["row_no"] < 2:
                continue
            cells = r["cells"]

            def cell(field):
                pos = f["positions"][headers[field]]
                return cells[pos] if pos < len(cells) else None
            tier = bf.text(cell("tier"))
            tier = {"Enterprise": "Tier 1/2", "Non-Enterprise": "Tier 3"}.get(tier, tier) if tier else None
            channel = bf.text(cell("fulfillment_channel"))
            channel = "Unknown" if channel == "#N/A" else channel
            want.append((name, r["row_no"], bf.text(cell("ucid")), bf.text(cell("stage")), tier, channel,
                         bf.day(cell("eom")), bf.day(cell("close_date")), bf.amount(cell("total_acv_usd"))))
    assert_same_rows(flash_jobs.flash_cell_cleaning(spark, odd_dir), want)


def test_unreadable_cells(spark, small_dir):
    headers = field_headers()
    want = []
    for name, f in _loaded_files(small_dir).items():
        for r in f["rows"]:
            if r["row_no"] < 2:
                continue
            for field in (*AMOUNT_FIELDS, *DATE_FIELDS):
                pos = f["positions"][headers[field]]
                c = r["cells"][pos] if pos < len(r["cells"]) else None
                if c is None or not c["text"]:
                    continue
                if field in AMOUNT_FIELDS:
                    bad = c["kind"] != "boolean" and bf.amount(c) == 0 and not _reads_as_zero(c["text"])
                else:
                    bad = bf.day(c) is None
                if bad:
                    want.append((name, r["row_no"], headers[field], c["kind"], c["text"]))
    assert want
    assert_same_rows(flash_jobs.flash_unreadable_cells(spark, small_dir), want)


def _reads_as_zero(text: str) -> bool:
    try:
        return Decimal(text.strip()) == 0
    except ArithmeticError:
        return False


def test_total_check_and_duplicates(spark, small_dir):
    deals = bf.deal_rows(small_dir)
    want = []
    for d in deals:
        product_sum = sum((d[c] for c in PRODUCT_AMOUNT_FIELDS), Decimal(0))
        diff = d["total_acv_usd"] - product_sum
        if abs(diff) > Decimal("0.01"):
            want.append((d["file"], d["row_no"], d["opp_id"], d["total_acv_usd"], product_sum, diff))
    assert_same_rows(flash_jobs.flash_total_check(spark, small_dir), want)

    groups = collections.defaultdict(list)
    for d in deals:
        if d["opp_id"] is not None:
            groups[(d["file"], d["opp_id"])].append(tuple(d[c] for c in FLASH_COLUMNS))
    dupes = [(f, o, len(v), len(set(v)) == 1) for (f, o), v in groups.items() if len(v) > 1]
    assert dupes
    assert_same_rows(flash_jobs.flash_duplicate_deals(spark, small_dir), dupes)


def test_amounts_of_any_size_are_readable(spark):
    texts = ["1e15", " 123456789012345678 ", "-.5", "7.", "1,5", "nan", "1d"]
    cells = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr(
        "text", "named_struct('kind', 'text', 'text', text) AS cell")
    assert {r.text for r in cells.where(is_unreadable_amount("cell")).collect()} == {"1,5", "nan", "1d"}
