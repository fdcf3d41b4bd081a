"""The month-end close: one full refresh, and a series of closes on one lasting store.

``monthly_close_refresh`` takes a snapshot, ingests uploads, updates locks, merges, validates
and publishes, in order and against one fresh store on the shared filesystem. Each step's
outcome becomes one row of the returned report; the data never passes through the
driver, only the small counts of the report do.

``close_upload`` closes the month of one upload on a store that keeps the bookings, locks and
reports of earlier closes. A close counts once its report is stored, as the last step. What an
interrupted close has stored by then is written again in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.operators import arr, checks, flash, live, periods, quality
from closebook.operators.periods import BookingsStore
from closebook.plans import check_jobs, defaults as D
from closebook.plans.flash_jobs import INGEST, ingest_uploads
from closebook.plans.live_jobs import live_bookings_history
from closebook.schemas import MERGED_COLUMNS
from closebook.session import cut_lineage, new_workspace
from closebook.sources.tables import Tables

REPORT_SCHEMA = "step string, status string, rows bigint, detail string"


def monthly_close_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the close for the default as-of date and return one report row per step."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "close")
    steps: list[tuple[str, str, int, str]] = []

    snapshot = arr.latest_snapshot(t.arr_balances, D.AS_OF)
    snapshot.write.parquet(f"{ws}/arr_snapshot")
    snap = spark.read.parquet(f"{ws}/arr_snapshot")
    snap_date = snap.agg(F.max("balance_date")).first()[0]
    steps.append(("arr_snapshot", "ok" if snap_date else "missing", snap.count(), str(snap_date)))

    store = BookingsStore(spark, f"{ws}/bookings")
    audit = ingest_uploads(spark, t.sheet_rows, store)
    by_status = {r["status"]: r["n"] for r in audit.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    steps.append(("ingest_uploads", "ok", int(sum(by_status.values())),
                  ", ".join(f"{k}={v}" for k, v in sorted(by_status.items()))))

    locks = store.locks()
    steps.append(("update_locks", "ok", locks.count(), "months locked to an upload"))

    live = live_bookings_history(spark, tables_dir, skip_months=locks.select("period"))
    merged = periods.merge_bookings(store.deals(), live, locks)
    merged = cut_lineage(merged.select(*MERGED_COLUMNS))
    steps.append(("merge", "ok", merged.count(), "unified bookings rows"))

    corrected = quality.finance_overrides_apply(merged.where("data_source = 'live'"), t.finance_overrides, t.opportunities)
    steps.append(("finance_overrides", "pending", corrected.where("overridden").count(),
                  "live rows that finance corrected; the next upload will hold the corrections"))

    report = check_jobs.run_checks(spark, tables_dir, merged).collect()
    failed = [r["check_name"] for r in report if not r["passed"]]
    steps.append(("validate", "failed" if failed else "passed", len(report), ", ".join(failed)))

    try:
        check_jobs.publish(spark, merged, spark.createDataFrame(report), f"{ws}/published")
        steps.append(("publish", "published", merged.count(), f"{ws}/published"))
    except checks.PublishBlocked as err:
        steps.append(("publish", "blocked", 0, str(err)))
    return spark.createDataFrame(steps, REPORT_SCHEMA)


# What each close reported: one file for each close, in a folder named after the upload.
CLOSES_SCHEMA = "upload_id bigint, as_of date, period date, source string, total_acv_usd decimal(30,6)"


def close_upload(spark: SparkSession, tables_dir: str, root: str, upload_id: int, as_of: dt.date,
                 start: dt.date = D.HISTORY_START) -> None:
    """Close with one upload on the store under ``root``, as of its date.

    The upload's deals are added to the store and lock their months. Months that no upload has
    locked so far come from the CRM, from ``start`` to the end of the month of ``as_of``. Closing an
    upload again changes nothing.
    """
    store, t = BookingsStore(spark, root), Tables(spark, tables_dir)
    if upload_id in closed_uploads(spark, root):
        return
    store.ingest(flash.flash_deals(t.sheet_rows.where(F.col("upload_id") == upload_id), as_of, INGEST))
    locks = periods.known_locks(store.locks())
    crm = live.live_bookings(t.opportunities, t.accounts, t.opportunity_periods, t.fx_rates, start,
                             F.last_day(F.lit(as_of)), as_of, skip_months=locks.select("period"))
    columns = ["period", "is_closed_won", "total_acv_usd"]
    rows = (periods.locked_rows(store.deals(), locks).select(F.lit("flash").alias("source"), *columns)
            .unionByName(crm.select(F.lit("live").alias("source"), *columns)))
    report = rows.groupBy("period", "source").agg(
        F.coalesce(F.sum(F.when(F.col("is_closed_won"), F.col("total_acv_usd"))), F.lit(0)).cast("decimal(30,6)").alias("total_acv_usd"))
    (report.withColumn("as_of", F.lit(as_of)).coalesce(1)  # one row per month
     .write.mode("overwrite").parquet(f"{root}/closes/upload_id={upload_id}"))


def _stored_closes(spark: SparkSession, root: str) -> DataFrame:
    return BookingsStore(spark, root).read(f"{root}/closes", CLOSES_SCHEMA)


def closed_uploads(spark: SparkSession, root: str) -> set[int]:
    """Uploads that were closed on the store, one for each month end or re-issue."""
    return {row.upload_id for row in _stored_closes(spark, root).select("upload_id").distinct().collect()}


def close_history(spark: SparkSession, root: str) -> DataFrame:
    """What every close reported per month, and how that changed from the close before it."""
    closes = _stored_closes(spark, root)
    before = closes.select("upload_id").distinct().select(  # one row per close
        "upload_id", F.lag("upload_id").over(Window.orderBy("upload_id")).alias("previous_id"))
    previous = closes.select(F.col("upload_id").alias("previous_id"), "period", F.col("total_acv_usd").alias("previous"))
    return closes.join(before, "upload_id").join(previous, ["previous_id", "period"], "left").select(
        "upload_id", "as_of", "period", "source", "total_acv_usd",
        (F.col("total_acv_usd") - F.col("previous")).cast("decimal(31,6)").alias("change"))


def successive_closes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Close with every upload in order, each as of the UTC date of its newest file.

    ``root`` is the store to continue, a new one by default. Returns the history of its closes.
    """
    root = root or new_workspace(spark, "closes")
    day = F.expr("date_from_unix_date(CAST(floor(unix_micros(max(modified_at)) / 86400000000) AS int))")
    uploads = Tables(spark, tables_dir).sheet_rows.groupBy("upload_id").agg(day.alias("as_of"))
    for row in uploads.orderBy("upload_id").collect():
        close_upload(spark, tables_dir, root, row.upload_id, row.as_of)
    return close_history(spark, root)
