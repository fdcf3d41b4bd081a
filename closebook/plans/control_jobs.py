"""Named jobs that check the close against control reports, and the pack that publishes checked figures only."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import arr, checks, controls, hr, live
from closebook.plans import defaults as D
from closebook.plans.merge_jobs import merged_frame
from closebook.session import cut_lineage, new_workspace
from closebook.sources.tables import Tables

log = logging.getLogger(__name__)


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified bookings added up by month, source, geo and outcome, which is all that the checks need."""
    keys = ["period", "data_source", "geo", "is_closed_won"]
    return cut_lineage(merged_frame(spark, tables_dir).groupBy(*keys).agg(F.sum("total_acv_usd").alias("total_acv_usd")))


def historical_acv_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won contract value of locked months by geo against the finance metrics workbook, within 0.1%."""
    return controls.historical_acv(_totals(spark, tables_dir).where("data_source = 'flash'"), Tables(spark, tables_dir).acv_controls)


def arr_total_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Total ARR of the latest snapshot against the ARR detail report, within 0.1%."""
    t = Tables(spark, tables_dir)
    return controls.arr_total(t.arr_balances, t.arr_details, as_of)


def retention_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-level twelve-month retention against the values that finance reported."""
    t = Tables(spark, tables_dir)
    return controls.retention(t.arr_balances, t.retention_reported)


def headcount_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active headcount against the monthly HR report."""
    t = Tables(spark, tables_dir)
    return controls.headcount(spark, t.employees, t.hr_headcount, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH)


def account_regression_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARR of the customers that are rechecked after every change to the ARR calculation."""
    t = Tables(spark, tables_dir)
    return controls.account_regression(t.arr_balances, t.regression_accounts)


def _figures(spark: SparkSession, tables: Tables, totals: DataFrame) -> DataFrame:
    """``metric, metric_date, value`` of the pack."""
    retention = arr.net_revenue_retention(tables.arr_balances)
    parts = [
        (totals.where("is_closed_won").groupBy("period").agg(F.sum("total_acv_usd").alias("total")), "acv", "period", "total"),
        (arr.arr_summary(tables.arr_balances), "arr", "balance_date", "total_arr"),
        (retention, "grr", "balance_date", "grr"),
        (retention, "nrr", "balance_date", "nrr"),
        (hr.active_headcount(spark, tables.employees, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH), "headcount", "month_end", "headcount"),
    ]
    return _union([df.select(F.lit(metric).alias("metric"), F.col(date).alias("metric_date"), F.col(value).cast("double").alias("value"))
                   for df, metric, date, value in parts]).where("value IS NOT NULL")


def _verdicts(spark: SparkSession, tables: Tables, totals: DataFrame, as_of: dt.date) -> DataFrame:
    """``metric, metric_date, passed`` of every row of the control checks."""
    flash = totals.where("data_source = 'flash'")
    retention = controls.retention(tables.arr_balances, tables.retention_reported)
    parts = [
        (controls.historical_acv(flash, tables.acv_controls), "acv", "period", "passed"),
        (controls.arr_total(tables.arr_balances, tables.arr_details, as_of), "arr", "balance_date", "passed"),
        (retention, "grr", "balance_date", "grr_passed"),
        (retention, "nrr", "balance_date", "nrr_passed"),
        (controls.headcount(spark, tables.employees, tables.hr_headcount, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH),
         "headcount", "month_end", "passed"),
    ]
    latest = checks.latest_locked_period(flash)
    if latest is not None:
        # Months that are still live are judged by how well the live build met the last locked month.
        month = live.live_bookings(tables.opportunities, tables.accounts, tables.opportunity_periods, tables.fx_rates, latest, None, as_of)
        compared = checks.live_vs_flash(flash.where(F.col("period") == F.lit(latest)), month, latest)
        unlocked = totals.where("data_source = 'live'").select(F.col("period").alias("open_period")).distinct()
        parts.append((unlocked.crossJoin(compared), "acv", "open_period", "passed"))  # one row per geo
    return _union([df.select(F.lit(metric).alias("metric"), F.col(date).alias("metric_date"), F.col(passed).alias("passed"))
                   for df, metric, date, passed in parts])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validated_reporting_pack(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Build the monthly pack and publish each figure only if all its checks passed.

    Every run adds to two tables under ``root``, a new folder by default: the published figures to
    ``pack/``, and then every figure with its checks to ``validation_log/``, which makes the run's pack
    the current one (see :func:`published_pack`). Returns what was logged. Each withheld figure is
    reported as a warning.
    """
    root = root or new_workspace(spark, "reporting-pack")
    tables, totals = Tables(spark, tables_dir), _totals(spark, tables_dir)
    counts = _verdicts(spark, tables, totals, as_of).groupBy("metric", "metric_date").agg(
        F.count("*").alias("checked"), F.count_if(~F.col("passed")).alias("failed"))
    judged = cut_lineage(_figures(spark, tables, totals).join(counts, ["metric", "metric_date"], "left")
                         .na.fill(0, ["checked", "failed"]).withColumn("published", F.expr("checked > 0 AND failed = 0")))
    for row in judged.where("NOT published").orderBy("metric", "metric_date").collect():  # one row per metric and month
        log.warning("withheld %s of %s: %s of %s checks failed", row.metric, row.metric_date, row.failed, row.checked)
    run = f"run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    judged.where("published").select("metric", "metric_date", "value").coalesce(1).write.parquet(f"{root}/pack/{run}")
    judged.coalesce(1).write.parquet(f"{root}/validation_log/{run}")
    return judged


def published_pack(spark: SparkSession, root: str) -> DataFrame:
    """``metric, metric_date, value`` that the latest complete run under ``root`` published."""
    latest = spark.read.parquet(f"{root}/validation_log").agg(F.max("run")).first()[0]
    return spark.read.schema("metric string, metric_date date, value double").parquet(f"{root}/pack/run={latest}")
