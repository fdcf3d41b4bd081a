"""Workbook build against a row-at-a-time reading of the same rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from closebook.operators import flash
from closebook.plans import flash_jobs
from closebook.schemas import FLASH_COLUMNS
from tests import flash_bruteforce as bf
from tests.helpers import assert_same_rows


def test_flash_bookings_match_bruteforce(spark, small_dir):
    got = flash_jobs.flash_bookings(spark, small_dir)
    want = [tuple(r[c] for c in FLASH_COLUMNS) for r in bf.deal_rows(small_dir, sheets=("2026 Data",))]
    assert len(want) > 0
    assert_same_rows(got, want, FLASH_COLUMNS)


def test_loaded_deals_on_odd_rows_match_bruteforce(spark, odd_dir):
    got = flash_jobs.loaded_deals(spark, odd_dir).select(*FLASH_COLUMNS, "row_no")
    want = [tuple(r[c] for c in FLASH_COLUMNS + ["row_no"]) for r in bf.deal_rows(odd_dir)]
    assert_same_rows(got, want)


def test_ingest_audit_matches_bruteforce(spark, small_dir):
    audit = flash_jobs.flash_upload_ingest(spark, small_dir)
    deals = bf.deal_rows(small_dir)
    want = []
    for name, f in bf.files(bf.load(small_dir), ("2025 Data", "2026 Data")).items():
        mine = [d for d in deals if d["file"] == name]
        want.append((name, f["upload_id"], f["sheet"], f["status"], f["missing"], f["rows_in"], len(mine),
                     sum(d["is_closed_won"] for d in mine), sum(d["is_closed_pending"] for d in mine),
                     sorted({d["eom"] for d in mine})))
    assert {w[3] for w in want} >= {"loaded", "missing_sheet", "missing_columns"}
    assert_same_rows(audit, want)


def test_header_binding_last_duplicate_wins(spark, small_dir):
    pos = flash_jobs.flash_header_binding(spark, small_dir)
    dupes = pos.where(F.col("header") == "Total ACV").groupBy("file", "sheet").count()
    assert dupes.where("count > 1").count() == 0
    rows = spark.read.parquet(f"{small_dir}/sheet_rows.parquet").where("row_no = 1").collect()
    for r in rows:
        texts = [c["text"].strip() if c and c["text"] is not None else None for c in r["cells"]]
        if texts.count("Total ACV") > 1:
            last = max(i for i, t in enumerate(texts) if t == "Total ACV")
            got = pos.where((F.col("file") == r["file"]) & (F.col("header") == "Total ACV")).first()
            assert got["position"] == last


def test_headers_are_looked_up_once_per_file(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/sheet_rows.parquet")
    bound = flash.bound_rows(rows, flash.file_catalog(rows))
    plan = bound._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[:plan.index("Join")]
    assert "places" in above_join and "positions" not in above_join


def test_cell_rules_hand_cases(spark):
    from closebook.functions import cells as C
    rows = [
        ("number", "0"), ("number", "-0"), ("number", "42"), ("text", ""), ("text", "  "), ("text", " a "),
        ("text", "0"), ("boolean", "false"), ("boolean", "true"), ("error", "#N/A"), ("text", "1,234"),
        ("text", " 12.5 "), ("text", "1e3"), ("text", "nan"), ("text", "inf"),
        ("date", "2026-05-31 00:00:00"), ("text", "05/31/2026 10:00"), ("text", "5/1/2026"),
        ("text", "5/1/2026 10:00"), ("text", "2026-02-30"), ("number", "46173"), ("text", "12/31"),
    ]
    df = spark.createDataFrame([((k, t),) for k, t in rows], "c struct<kind:string,text:string>")
    got = df.select(C.clean_text("c").alias("t"), C.to_amount("c").alias("a"), C.to_day("c").alias("d")).collect()
    for (k, t), g in zip(rows, got):
        cell = {"kind": k, "text": t}
        assert g["t"] == bf.text(cell), (k, t)
        assert g["a"] == bf.amount(cell), (k, t)
        assert g["d"] == bf.day(cell), (k, t)
    assert got[2]["t"] == "42" and got[0]["t"] is None and got[4]["t"] == ""
    assert got[12]["a"] == 1000 and got[10]["a"] == 0 and got[13]["a"] == 0
    assert got[15]["d"] == dt.date(2026, 5, 31) and got[16]["d"] == dt.date(2026, 5, 31)
    assert got[17]["d"] == dt.date(2026, 5, 1) and got[18]["d"] is None and got[20]["d"] is None
