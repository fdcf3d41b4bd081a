"""Checks of reported figures against the control reports of other teams.

Every check returns one row per compared key with both values, their difference and ``passed``.
A value without its counterpart fails. Control reports are small, but nothing relies on that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import arr, hr
from closebook.operators.checks import DEFAULT_TOLERANCE, reconcile

TOTAL = "decimal(30,6)"
# Retention values are reported in whole dollars.
ROUNDING = 0.5


def historical_acv(flash: DataFrame, controls: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Won contract value of locked months by geo, against the finance metrics workbook.

    ``flash`` holds the bookings of the winning uploads. The workbook's units are added up.
    """
    booked = flash.where("is_closed_won").groupBy("period", "geo").agg(F.sum("total_acv_usd").cast(TOTAL).alias("v"))
    control = controls.groupBy("period", "geo").agg(F.sum("total_acv_usd").cast(TOTAL).alias("v"))
    # Controls of months that are not locked have nothing to check yet.
    control = control.join(flash.select("period").distinct(), "period", "left_semi")
    return reconcile(booked, control, ["period", "geo"], "v", tolerance, "flash_total", "control_total", "decimal(31,6)")


def arr_total(balances: DataFrame, details: DataFrame, as_of: dt.date, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Total ARR of the latest snapshot against the live contract lines of the same date."""
    latest = arr.latest_snapshot(balances, as_of)
    total = latest.groupBy("balance_date").agg(F.sum("arr").cast(TOTAL).alias("v"))
    lines = (details.join(latest.select("balance_date").distinct(), "balance_date", "left_semi")
             .groupBy("balance_date").agg(F.sum("live_arr").cast(TOTAL).alias("v")))
    return reconcile(total, lines, ["balance_date"], "v", tolerance, "total_arr", "detail_arr", "decimal(31,6)")


def retention(balances: DataFrame, reported: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Twelve-month retention of each customer against the values that finance reported.

    Covers the snapshots that finance reported on. ``grr_passed`` and ``nrr_passed`` need the opening
    value to agree too, as both ratios are based on it.
    """
    own = arr.customer_retention_detail(balances).select(
        "balance_date", "ucid", F.struct("prior_arr", "retained_arr", "current_arr").alias("own"))
    own = own.join(reported.select("balance_date").distinct(), "balance_date", "left_semi")
    both = own.join(reported.select("balance_date", "ucid", F.struct("opening_value", "grr_value", "nrr_value").alias("reported")),
                    ["balance_date", "ucid"], "full_outer")

    def agrees(value: str, control: str) -> str:
        return f"abs({value} - {control}) <= greatest({ROUNDING}, {tolerance} * abs({control}))"

    opening = agrees("own.prior_arr", "reported.opening_value")
    return both.selectExpr(
        "balance_date", "ucid", "own.prior_arr AS opening_arr", "reported.opening_value",
        "own.retained_arr", "reported.grr_value", "own.current_arr", "reported.nrr_value",
        f"coalesce({opening} AND {agrees('own.retained_arr', 'reported.grr_value')}, false) AS grr_passed",
        f"coalesce({opening} AND {agrees('own.current_arr', 'reported.nrr_value')}, false) AS nrr_passed")


def headcount(spark: SparkSession, employees: DataFrame, report: DataFrame, first_month: dt.date, last_month: dt.date,
              tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Active employees at each month end that the HR report covers, against its sum over all locations."""
    control = report.groupBy("month_end").agg(F.sum("headcount").alias("headcount"))
    active = hr.active_headcount(spark, employees, first_month, last_month).join(control.select("month_end"), "month_end", "left_semi")
    return reconcile(active, control, ["month_end"], "headcount", tolerance, "headcount", "reported_headcount")


def account_digests(balances: DataFrame) -> DataFrame:
    """``ucid, balance_date, rows, arr, digest``: a value that any changed, missing or added row changes.

    It doesn't depend on the order of rows or on when they were loaded, so digests of two runs of the
    ARR calculation tell which customers differ without comparing rows.
    """
    line = F.xxhash64("ucid", "balance_date", "geo", "product_family", "arr").cast("decimal(20,0)")
    return balances.groupBy("ucid", "balance_date").agg(
        F.count("*").alias("rows"), F.sum("arr").cast(arr.ARR_TYPE).alias("arr"), F.sum(line).cast("string").alias("digest"))


def changed_accounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``ucid, balance_date, arr_before, arr_after`` where two runs of the ARR calculation differ."""
    sides = [account_digests(x).select("ucid", "balance_date", F.struct("rows", "digest").alias(f"found_{name}"),
                                       F.col("arr").alias(f"arr_{name}")) for name, x in (("before", before), ("after", after))]
    return (sides[0].join(sides[1], ["ucid", "balance_date"], "full_outer")
            .where("NOT found_before <=> found_after").select("ucid", "balance_date", "arr_before", "arr_after"))


def account_regression(balances: DataFrame, expected: DataFrame) -> DataFrame:
    """ARR of fixed customers and snapshots, which must equal the expected values to the cent.

    A customer without rows at a snapshot has an ARR of 0. ``digest`` identifies the rows behind it.
    """
    wanted = expected.select("check_id", "ucid", "balance_date", "expected_arr")
    found = account_digests(balances.join(wanted.select("ucid", "balance_date").distinct(), ["ucid", "balance_date"], "left_semi"))
    return wanted.join(found, ["ucid", "balance_date"], "left").select(
        "check_id", "ucid", "balance_date", "expected_arr", F.coalesce("arr", F.lit(0)).cast(arr.ARR_TYPE).alias("arr"),
        (F.coalesce("arr", F.lit(0)) - F.col("expected_arr")).cast("decimal(29,2)").alias("difference"), "digest",
        (F.coalesce("arr", F.lit(0)) == F.col("expected_arr")).alias("passed"))
