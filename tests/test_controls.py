"""Checks against control reports, the reporting pack, and what explains the gaps."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from closebook.operators import checks, controls
from closebook.operators.live import NATIVE_AMOUNTS, kept_deals
from closebook.plans import check_jobs, control_jobs, defaults as D, merge_jobs, metrics_jobs
from closebook.plans.live_jobs import live_bookings_history
from closebook.sources.tables import Tables
from tests.tables import with_tables

JAN, END = dt.date(2026, 1, 1), dt.date(2026, 1, 31)


def test_historical_acv_tolerance(spark):
    flash = spark.createDataFrame([(JAN, g, v, w) for g, v, w in (
        ("A", "1000", True), ("A", "1", False), ("B", "1000", True), (None, "5", True), ("C", "7", True))],
        "period date, geo string, v string, is_closed_won boolean").withColumn("total_acv_usd", F.col("v").cast("decimal(20,6)"))
    rows = [("00A", "A", "500"), ("00B", "A", "500.9"), ("00A", "B", "1001.2"), ("00A", None, "5"), ("00A", "D", "3")]
    control = spark.createDataFrame([(JAN, *r) for r in rows] + [(dt.date(2027, 1, 1), "00A", "A", "9")],
                                    "period date, unit string, geo string, v string").withColumn("total_acv_usd", F.col("v").cast("decimal(18,2)"))
    found = {r.geo: r.passed for r in controls.historical_acv(flash, control).collect()}
    assert found == {"A": True, "B": False, None: True, "C": False, "D": False}


def test_arr_total_and_retention_tolerance(spark):
    year_ago = dt.date(2025, 1, 31)
    rows = [(year_ago, "x", 1000), (END, "x", 900), (year_ago, "y", 500), (END, "y", 800), (year_ago, "z", 50), (dt.date(2027, 1, 31), "x", 1)]
    balances = spark.createDataFrame(rows, "balance_date date, ucid string, arr int").withColumn("arr", F.col("arr").cast("decimal(18,2)"))
    for detail, passed in ((1701, True), (1703, False)):
        details = spark.createDataFrame([(END, detail), (year_ago, 1)], "balance_date date, live_arr int")
        assert [r.passed for r in controls.arr_total(balances, details, D.AS_OF).collect()] == [passed]
    reported = spark.createDataFrame([(END, "x", 1000, 899, 900), (END, "y", 500, 500, 803), (END, "new", 1, 1, 1)],
                                     "balance_date date, ucid string, opening_value int, grr_value int, nrr_value int")
    found = {r.ucid: (r.grr_passed, r.nrr_passed) for r in controls.retention(balances, reported).collect()}
    assert found == {"x": (False, True), "y": (True, False), "z": (False, False), "new": (False, False)}


def test_headcount_tolerance(spark):
    people = spark.createDataFrame([(i, dt.date(2020, 1, 1), None) for i in range(3)], "employee_id long, hire_date date, termination_date date")
    for counts, passed in (([2, 1], True), ([2, 2], False)):
        report = spark.createDataFrame([(END, n) for n in counts], "month_end date, headcount long")
        assert [r.passed for r in controls.headcount(spark, people, report, JAN, JAN).collect()] == [passed]


def test_account_regression_and_digests(spark, small_dir):
    t = Tables(spark, small_dir)
    checked = {r.check_id: r for r in control_jobs.account_regression_check(spark, small_dir).collect()}
    arr = defaultdict(Decimal)
    for row in t.arr_balances.collect():
        arr[row.ucid, row.balance_date] += row.arr
    expected = t.regression_accounts.collect()
    assert len(checked) == len(expected) > 0
    for row in expected:
        assert checked[row.check_id].passed == (arr[row.ucid, row.balance_date] == row.expected_arr)

    first = t.arr_balances.first()
    moved = F.when((F.col("ucid") == first.ucid) & (F.col("balance_date") == F.lit(first.balance_date)), F.col("arr") + 1).otherwise(F.col("arr"))
    after = t.arr_balances.withColumn("arr", moved.cast("decimal(18,2)")).repartition(5)
    assert [(r.ucid, r.balance_date) for r in controls.changed_accounts(t.arr_balances, after).collect()] == [(first.ucid, first.balance_date)]


def test_pack_withholds_only_the_broken_figure(spark, tiny_dir, tmp_path):
    report = Tables(spark, tiny_dir).hr_headcount
    months = sorted(r.month_end for r in report.select("month_end").distinct().collect())
    truth = control_jobs.headcount_reconciliation(spark, tiny_dir).where("headcount > 0")
    right = truth.select(F.unix_date("month_end").cast("long").alias("report_id"), "month_end",
                         F.lit("EMEA").alias("geo"), "headcount", F.current_timestamp().alias("reported_at"))
    broken = right.withColumn("headcount", F.when(F.col("month_end") == F.lit(months[0]), 10_000).otherwise(F.col("headcount")))
    folder = with_tables(tiny_dir, tmp_path, hr_headcount=broken)
    root = f"{tmp_path}/pack-store"
    log = control_jobs.validated_reporting_pack(spark, folder, root).collect()
    heads = {r.metric_date: (r.checked, r.failed, r.published) for r in log if r.metric == "headcount"}
    assert heads.pop(months[0]) == (1, 1, False)
    assert all(heads[m] == (1, 0, True) for m in months[1:]) and heads[dt.date(2023, 1, 31)] == (0, 0, False)
    published = {(r.metric, r.metric_date, r.value) for r in control_jobs.published_pack(spark, root).collect()}
    assert published == {(r.metric, r.metric_date, r.value) for r in log if r.published} and len(published) < len(log)
    assert {r.metric for r in log} == {"acv", "arr", "grr", "nrr", "headcount"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_gap_drivers_add_up(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = check_jobs.live_flash_gap_drivers(spark, folder).collect()
    merged = merge_jobs.merged_frame(spark, folder).where("data_source = 'flash'")
    flash = {r[0]: r[1] for r in merged.groupBy("period").agg(F.sum("total_acv_usd")).collect()}
    live = {r[0]: r[1] for r in live_bookings_history(spark, folder).groupBy("period").agg(F.sum("total_acv_usd")).collect()}
    amounts = defaultdict(Decimal)
    for row in rows:
        amounts[row.period] += row.amount
    assert len(rows) == 5 * len(flash)
    assert {m: live.get(m, 0) + x for m, x in amounts.items()} == flash


def test_gap_drivers_by_cause(spark):
    def bookings(rows):
        return spark.createDataFrame([(JAN, *r) for r in rows], "period date, opp_id string, native_currency string, v int").withColumn(
            "total_acv_usd", F.col("v").cast("decimal(20,6)"))

    flash = bookings([("a", None, 10), ("b", None, 25), ("b", None, 5), ("c", None, 7), (None, None, 1), (None, None, 2)])
    live = bookings([("a", "EUR", 8), ("b", "USD", 20), ("d", "USD", 4), (None, "USD", 6)])
    corrected = bookings([("a", "EUR", 9), ("b", "USD", 20), ("d", "USD", 100), (None, "USD", 6)])
    found = {r.driver: (r.deals, int(r.amount)) for r in checks.gap_drivers(flash, live, corrected).collect()}
    assert found == {"flash_only": (2, 10), "live_only": (2, -10), "override": (1, 1), "exchange_rate": (1, 1), "revision": (1, 10)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tieout_loses_no_booking(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = metrics_jobs.bookings_to_arr_tieout(spark, folder).collect()
    last = max(r[0] for r in Tables(spark, folder).arr_balances.select("balance_date").where(F.col("balance_date") <= F.lit(D.AS_OF)).distinct().collect())
    booked = merge_jobs.merged_frame(spark, folder).where(
        F.col("is_closed_won") & (F.col("eom") <= F.lit(last)) & (F.col("eom") > F.last_day(F.add_months(F.lit(last), -12))))
    assert sum(r.booked_nacv for r in rows) == booked.agg(F.sum("nacv_usd")).first()[0]
    assert len({r.ucid for r in rows}) == len(rows)
    assert all(r.unexplained == r.closing_arr - r.opening_arr - r.booked_nacv for r in rows)


def test_rate_in_force_against_brute_force(spark, small_dir):
    t = Tables(spark, small_dir)
    rates = [r for r in t.fx_rates.collect() if r.start_date and r.rate]
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for deal in kept_deals(t.opportunities, t.accounts, D.HISTORY_START, D.HISTORY_END, D.AS_OF).where("currency <> 'USD'").collect():
        known = [r for r in rates if r.currency == deal.currency and r.start_date <= deal.close_date]
        row = want[deal.close_date.replace(day=1), deal.currency]
        row[0] += 1
        if known:
            rate = max(known, key=lambda r: (r.start_date, r.modified_at, r.rate_id)).rate
            row[2] += (sum(deal[c] or 0 for c in NATIVE_AMOUNTS) / rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
        else:
            row[1] += 1
    found = check_jobs.fx_rate_misstatement(spark, small_dir).collect()
    assert {(r.period, r.currency): [r.deals, r.unpriced, r.in_force_usd] for r in found} == dict(want)
    assert any(r.misstatement for r in found) and sum(r.misstatement == 0 for r in found) > len(found) / 2
