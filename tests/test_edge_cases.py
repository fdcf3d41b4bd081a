"""Cases at the edge of the close: nothing locked, emptied versions, sub-cent amounts, odd snapshot dates."""

import datetime as dt
from decimal import Decimal

from closebook.operators import arr, checks
from closebook.plans import check_jobs
from closebook.plans.live_jobs import live_bookings_history
from closebook.schemas import MERGED_COLUMNS, conform
from closebook.streaming.versioned import read_latest, write_version


def test_gate_without_locked_months_fails_the_comparison(spark, tiny_dir):
    live_only = conform(live_bookings_history(spark, tiny_dir), MERGED_COLUMNS)
    report = {r.check_name: r for r in check_jobs.run_checks(spark, tiny_dir, live_only).collect()}
    assert not report["live_vs_flash"].passed and report["live_vs_flash"].failures == 0
    assert not any(r.published for r in report.values())


def test_an_empty_version_hides_the_one_before(spark, tmp_path):
    root = str(tmp_path / "deals")
    assert read_latest(spark, root) is None
    write_version(spark.range(3), root, 0)
    write_version(spark.range(0), root, 1)
    assert read_latest(spark, root).count() == 0
    assert read_latest(spark, root, before=1).count() == 3


def test_difference_on_the_tolerance_passes(spark):
    schema = "geo string, v decimal(30,6)"
    flash = spark.createDataFrame([("AMER", Decimal("0.090000")), ("EMEA", Decimal("0.090000"))], schema)
    live = spark.createDataFrame([("AMER", Decimal("0.090090")), ("EMEA", Decimal("0.090091"))], schema)
    rows = checks.reconcile(live, flash, ["geo"], "v").collect()
    assert {r.geo: r.passed for r in rows} == {"AMER": True, "EMEA": False}


def test_cohorts_follow_snapshots_within_a_month(spark):
    dates = [dt.date(2026, 1, 31), dt.date(2026, 2, 14), dt.date(2026, 2, 28)]
    rows = [(d, "1", "AMER", "a", Decimal(10), dt.datetime(2026, 3, 1)) for d in dates]
    balances = spark.createDataFrame(
        rows, "balance_date date, ucid string, geo string, product_family string, arr decimal(18,2), loaded_at timestamp")
    assert sorted(r.balance_date for r in arr.arr_cohort_retention(balances).collect()) == dates
