"""A series of closes on one store, and closes without uploads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from closebook.operators import flash, live
from closebook.plans import close_jobs, defaults as D, flash_jobs
from closebook.sources.tables import Tables
from tests.tables import with_tables


def expected(spark, folder):
    """Every close computed from scratch."""
    t, out, deals, before = Tables(spark, folder), [], [], {}
    for upload_id, modified in sorted(map(tuple, t.sheet_rows.groupBy("upload_id").agg(F.max("modified_at")).collect())):
        as_of = modified.astimezone(dt.timezone.utc).date()
        deals += flash.flash_deals(t.sheet_rows.where(F.col("upload_id") == upload_id), as_of).select(
            "upload_id", "period", "is_closed_won", "total_acv_usd").collect()
        locks = {}
        for row in deals:
            locks[row.period] = max(row.upload_id, locks.get(row.period, 0))
        crm = live.live_bookings(t.opportunities, t.accounts, t.opportunity_periods, t.fx_rates, D.HISTORY_START,
                                 F.last_day(F.lit(as_of)), as_of).select("period", "is_closed_won", "total_acv_usd").collect()
        totals = {}
        for row in [r for r in deals if locks[r.period] == r.upload_id] + [r for r in crm if r.period not in locks]:
            totals[row.period] = totals.get(row.period, Decimal(0)) + (row.total_acv_usd if row.is_closed_won else 0)
        out += [(upload_id, as_of, p, "flash" if p in locks else "live", v, v - before[p] if p in before else None) for p, v in totals.items()]
        before = totals
    return sorted(out, key=lambda r: r[:3])


def history(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:3])


def test_closes_continue_after_a_stop_and_repeat_without_change(spark, tiny_dir, tmp_path):
    rows = Tables(spark, tiny_dir).sheet_rows
    uploads = sorted(r.upload_id for r in rows.select("upload_id").distinct().collect())
    folder = with_tables(tiny_dir, tmp_path, sheet_rows=rows.where(F.col("upload_id").isin(uploads[9:13])))
    root, want = f"{tmp_path}/closes-store", expected(spark, folder)
    first = next(r for r in want if r[0] == uploads[9])
    # Stopped after the first close, and within the second one before its report.
    close_jobs.close_upload(spark, folder, root, first[0], first[1])
    assert close_jobs.closed_uploads(spark, root) == {uploads[9]}
    second = flash.flash_deals(Tables(spark, folder).sheet_rows.where(F.col("upload_id") == uploads[10]), dt.date(2026, 1, 1))
    close_jobs.BookingsStore(spark, root).write_uploads(second.limit(1))
    assert history(close_jobs.successive_closes(spark, folder, root)) == want
    versions = close_jobs.BookingsStore(spark, root).locks().count()
    assert history(close_jobs.successive_closes(spark, folder, root)) == want
    assert close_jobs.BookingsStore(spark, root).locks().count() == versions > 0


def test_close_without_uploads(spark, tiny_dir, tmp_path):
    folder = with_tables(tiny_dir, tmp_path, sheet_rows=Tables(spark, tiny_dir).sheet_rows.limit(0))
    assert flash_jobs.flash_upload_ingest(spark, folder).count() == 0
    assert flash_jobs.bookings_restatement(spark, folder).count() == 0
    assert close_jobs.successive_closes(spark, folder).count() == 0
    steps = {r.step: r.status for r in close_jobs.monthly_close_refresh(spark, folder).collect()}
    assert steps["publish"] == "blocked"
