"""Validation before publishing: reconciliations against controls and the publish gate.

A reconciliation compares an aggregate with a control aggregate by key (null-safe, so a
null key matches a null key) and passes a key when both sides are present and
``|actual - control| <= tolerance * |control|``; a key on one side only fails. The gate
collects one small row per check to the driver (the only collect), decides, and then
writes the exact persisted data it checked — or raises, naming the failed checks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 0.001


class PublishBlocked(RuntimeError):
    """Raised when a publish is attempted while some validation check fails."""


def reconcile(actual: DataFrame, control: DataFrame, keys: list[str], measure: str,
              tolerance: float = DEFAULT_TOLERANCE, actual_name: str = "actual",
              control_name: str = "control", difference_type: str | None = None) -> DataFrame:
    """Null-safe full outer comparison of two aggregates keyed by ``keys``."""
    a = actual.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(measure).alias(actual_name))
    c = control.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(measure).alias(control_name))
    cond = None
    for k in keys:
        term = F.col(f"_a_{k}").eqNullSafe(F.col(f"_c_{k}"))
        cond = term if cond is None else cond & term
    joined = a.join(c, cond, "full_outer")
    diff: Column = F.col(actual_name) - F.col(control_name)
    if difference_type:
        diff = diff.cast(difference_type)
    passed = F.coalesce(
        F.col(actual_name).isNotNull() & F.col(control_name).isNotNull()
        & (F.abs(F.col(actual_name) - F.col(control_name)) <= F.lit(Decimal(str(tolerance))) * F.abs(F.col(control_name))),
        F.lit(False),
    )
    key_cols = [F.coalesce(F.col(f"_a_{k}"), F.col(f"_c_{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, actual_name, control_name, diff.alias("difference"), passed.alias("passed"))


def latest_locked_period(locks: DataFrame):
    """The most recent locked month (one scalar), or None when nothing is locked."""
    return locks.agg(F.max("period")).first()[0]


def winning_rows(flash: DataFrame, locks: DataFrame, period) -> DataFrame:
    """Rows of ``period``'s winning upload in that month."""
    lock = locks.where(F.col("period") == F.lit(period)).select("period", "upload_id")
    return flash.where(F.col("period") == F.lit(period)).join(F.broadcast(lock), ["period", "upload_id"], "left_semi")


def live_vs_flash(flash_month: DataFrame, live_month: DataFrame, period,
                  tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Geo totals of one locked month: winning upload against the live build."""
    f = flash_month.groupBy("geo").agg(F.sum("total_acv_usd").cast("decimal(30,6)").alias("v"))
    lv = live_month.groupBy("geo").agg(F.sum("total_acv_usd").cast("decimal(30,6)").alias("v"))
    out = reconcile(lv, f, ["geo"], "v", tolerance, "live_total", "flash_total", "decimal(31,6)")
    return out.select(F.lit(period).cast("date").alias("period"), "geo", "flash_total", "live_total",
                      "difference", "passed")


def flash_vs_live_deals(flash_month: DataFrame, live_month: DataFrame, period) -> DataFrame:
    """Deal-level comparison of one locked month between its winning upload and live."""
    f = flash_month.where(F.col("opp_id").isNotNull()).groupBy("opp_id").agg(
        F.sum("total_acv_usd").cast("decimal(30,6)").alias("flash_total"))
    lv = live_month.where(F.col("opp_id").isNotNull()).groupBy("opp_id").agg(
        F.sum("total_acv_usd").cast("decimal(30,6)").alias("live_total"))
    j = f.join(lv, "opp_id", "full_outer")
    status = (F.when(F.col("flash_total").isNotNull() & F.col("live_total").isNotNull(), F.lit("both"))
              .when(F.col("flash_total").isNotNull(), F.lit("flash_only")).otherwise(F.lit("live_only")))
    return j.select(
        F.lit(period).cast("date").alias("period"), "opp_id", "flash_total", "live_total", status.alias("status"),
        (F.col("live_total") - F.col("flash_total")).cast("decimal(31,6)").alias("difference"),
    )


def gap_drivers(flash: DataFrame, live: DataFrame, corrected: DataFrame) -> DataFrame:
    """Why locked months differ between live and their winning uploads: ``period, driver, deals, amount``.

    ``flash`` and ``live`` are bookings of the same months and ``corrected`` holds the live ones after
    finance's overrides. Per month, the live total and the five amounts add up to the upload's total.
    Deals without a CRM id never match; on each side they count as one deal. All is added up per deal
    first, so a single aggregation lines up the three inputs.
    """
    zero = F.lit(0).cast("decimal(20,6)")

    def side(rows: DataFrame, name: str) -> DataFrame:
        foreign = F.col("native_currency") != "USD" if name == "live" else F.lit(None).cast("boolean")
        return rows.select(
            "period", "opp_id", F.when(F.col("opp_id").isNull(), F.lit(name == "flash")).alias("unmatched_side"),
            *[(F.col("total_acv_usd") if name == x else zero).alias(x) for x in ("flash", "live", "corrected")],
            F.lit(name == "flash").alias("in_flash"), F.lit(name != "flash").alias("in_live"), foreign.alias("foreign"))

    rows = side(flash, "flash").unionByName(side(live, "live")).unionByName(side(corrected, "corrected"))
    deals = rows.groupBy("period", "opp_id", "unmatched_side").agg(
        *[F.sum(x).cast("decimal(30,6)").alias(x) for x in ("flash", "live", "corrected")],
        *[F.coalesce(F.bool_or(x), F.lit(False)).alias(x) for x in ("in_flash", "in_live", "foreign")])
    both = "in_flash AND in_live"
    amounts = {
        "flash_only": ("NOT in_live", "flash"), "live_only": ("NOT in_flash", "-live"),
        "override": (both, "corrected - live"),
        "exchange_rate": (f"{both} AND foreign", "flash - corrected"),
        "revision": (f"{both} AND NOT foreign", "flash - corrected"),
    }
    drivers = ", ".join(f"struct('{name}' AS driver, CAST(IF({when}, {amount}, 0) AS decimal(31,6)) AS amount)"
                        for name, (when, amount) in amounts.items())
    return deals.selectExpr("period", f"inline(array({drivers}))").groupBy("period", "driver").agg(
        F.count_if(F.col("amount") != 0).alias("deals"), F.sum("amount").cast("decimal(31,6)").alias("amount"))


def summarize_checks(spark, counts: dict[str, tuple[int, int]]) -> DataFrame:
    """Check rows from ``{name: (failures, examined)}``; a check that examined nothing fails."""
    rows = [(name, int(f), bool(f == 0 and n > 0)) for name, (f, n) in counts.items()]
    published = all(r[2] for r in rows) and bool(rows)
    return spark.createDataFrame(
        [(n, f, p, published) for n, f, p in rows],
        "check_name string, failures bigint, passed boolean, published boolean",
    )
