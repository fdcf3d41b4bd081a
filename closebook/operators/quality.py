"""Data-quality reports on the CRM and rate tables behind the live build.

Each report explains a way the live numbers can silently go wrong: deals dropped for a
missing account, first-period values that disagree, NACV missing while products are
booked, business keys shared by deals, and rate gaps that distort conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import LiveConfig
from closebook.functions import money
from closebook.operators import live


def orphan_deals(opportunities: DataFrame, accounts: DataFrame, start, end, as_of,
                 cfg: LiveConfig = LiveConfig()) -> DataFrame:
    """Closed deals passing the live filters whose account is missing or unknown."""
    deals = opportunities.where(live.closed_deal_filter(start, end, as_of, cfg))
    orphans = deals.join(accounts.select("account_id"), "account_id", "left_anti")
    reason = F.when(F.col("account_id").isNull(), F.lit("no_account_id")).otherwise(F.lit("unknown_account"))
    return orphans.select("opp_id", "account_id", "close_date", "stage", reason.alias("reason"))


def period_value_duplicates(period_values: DataFrame) -> DataFrame:
    """Deals with several first-period rows; whether the independent maxima mix rows."""
    rows = period_values.where(F.col("period_number") == 1).select("opp_id", "nacv", "uplift")
    w = Window.partitionBy("opp_id")
    flagged = rows.select(
        "opp_id", "nacv", "uplift",
        F.max("nacv").over(w).alias("max_nacv"), F.max("uplift").over(w).alias("max_uplift"),
    ).withColumn("both", F.col("nacv").eqNullSafe(F.col("max_nacv")) & F.col("uplift").eqNullSafe(F.col("max_uplift")))
    agg = flagged.groupBy("opp_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("nacv", "uplift")).alias("distinct_values"),
        F.max("max_nacv").alias("max_nacv"), F.max("max_uplift").alias("max_uplift"),
        (~F.bool_or("both")).alias("split"),
    )
    return agg.where(F.col("rows") >= 2)


def nacv_product_gap(opportunities: DataFrame, accounts: DataFrame, period_values: DataFrame,
                     start, end, as_of) -> DataFrame:
    """Kept deals whose first-period NACV is zero or missing while product amounts are not."""
    deals = live.kept_deals(opportunities, accounts, start, end, as_of)
    deals = deals.join(live.first_period_values(period_values), "opp_id", "left")
    product = money.native_total(live.NATIVE_AMOUNTS)
    out = deals.select(
        F.col("opp_ref").alias("opp_id"), F.trunc("close_date", "MM").alias("period"),
        F.coalesce("nacv", F.lit(0)).cast("decimal(18,2)").alias("nacv_native"),
        product.alias("product_native"),
    )
    return out.where((F.col("nacv_native") == 0) & (F.col("product_native") != 0))


def duplicate_uoid_report(opportunities: DataFrame, accounts: DataFrame, start, end, as_of) -> DataFrame:
    """Business deal keys held by two or more kept deals, with those deals' CRM ids."""
    deals = live.kept_deals(opportunities, accounts, start, end, as_of).where(F.col("uoid").isNotNull())
    return deals.groupBy("uoid").agg(
        F.count(F.lit(1)).alias("deals"), F.array_sort(F.collect_list("opp_ref")).alias("opp_ids"),
    ).where(F.col("deals") >= 2)


def shared_customer_keys(accounts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Customer keys held by several accounts, with those accounts' deal count."""
    deals_per_account = opportunities.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    accts = accounts.where(F.col("ucid").isNotNull()).select("ucid", "account_id")
    joined = accts.join(deals_per_account, "account_id", "left")
    return joined.groupBy("ucid").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_list("account_id")).alias("account_ids"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("deals"),
    ).where(F.col("accounts") >= 2)


def live_horizon(opportunities: DataFrame, accounts: DataFrame, start, end, as_of) -> DataFrame:
    """Deals the live build keeps for a range the horizon cuts, one row per deal."""
    deals = live.kept_deals(opportunities, accounts, start, end, as_of)
    return deals.select(F.col("opp_ref").alias("opp_id"), "close_date", "stage")


def bookings_by_currency(opportunities: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                         start, end, as_of) -> DataFrame:
    """Monthly live bookings per deal currency, native and in USD (rate duplicates repeat)."""
    rows = live.with_fx(live.kept_deals(opportunities, accounts, start, end, as_of), fx_rates)
    native = money.native_total(live.NATIVE_AMOUNTS)
    rows = rows.select(
        F.trunc("close_date", "MM").alias("period"), F.col("currency").alias("native_currency"), "opp_id",
        native.alias("native"), money.to_usd(native, F.col("fx_divisor")).cast("decimal(20,6)").alias("usd"),
    )
    return rows.groupBy("period", "native_currency").agg(
        F.count_distinct("opp_id").alias("deals"),
        F.sum("native").cast("decimal(30,2)").alias("total_native"),
        F.sum("usd").cast("decimal(30,6)").alias("total_acv_usd"),
    )


def _rate_month_stats(fx_rates: DataFrame) -> DataFrame:
    """Per currency and month: rates dated the 1st, dated mid-month, zero and null."""
    month = F.trunc("start_date", "MM")
    first = F.col("start_date") == month
    return fx_rates.where(F.col("start_date").isNotNull()).groupBy(
        F.col("currency").alias("r_currency"), month.alias("r_month")).agg(
        F.count_if(first).alias("on_first"),
        F.count_if(~first).alias("mid_month"),
        F.count_if(first & (F.col("rate") == 0)).alias("zero"),
        F.count_if(first & F.col("rate").isNull()).alias("null_rate"),
    )


def fx_issues(opportunities: DataFrame, accounts: DataFrame, fx_rates: DataFrame, start, end, as_of) -> DataFrame:
    """Rate problems per currency and close month among kept non-USD deals."""
    deals = live.kept_deals(opportunities, accounts, start, end, as_of).where(F.col("currency") != "USD")
    groups = deals.groupBy("currency", F.trunc("close_date", "MM").alias("rate_month")).agg(
        F.count_distinct("opp_id").alias("deals"))
    stats = _rate_month_stats(fx_rates)
    joined = groups.join(stats, (F.col("currency") == F.col("r_currency")) & (F.col("rate_month") == F.col("r_month")),
                         "left")
    def n(c):
        return F.coalesce(F.col(c), F.lit(0))

    issues = F.array(
        F.when(n("on_first") == 0, F.lit("missing")),
        F.when(n("mid_month") > 0, F.lit("mid_month")),
        F.when(n("on_first") > 1, F.lit("duplicate")),
        F.when(n("zero") > 0, F.lit("zero")),
        F.when(n("null_rate") > 0, F.lit("null_rate")),
    )
    return joined.select("currency", "rate_month", F.explode(issues).alias("issue"), "deals").where(
        F.col("issue").isNotNull())


def latest_rates(fx_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Per currency, the rate with the greatest start date on or before ``as_of`` (non-zero)."""
    usable = fx_rates.where(F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(as_of))
                            & F.col("rate").isNotNull() & (F.col("rate") != 0))
    return usable.groupBy("currency").agg(F.max_by("rate", F.struct("start_date", "rate_id")).alias("latest_rate"))


def fx_rate_sensitivity(opportunities: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                        start, end, as_of) -> DataFrame:
    """Live USD at the close-month rate versus at the latest available rate, per month and currency."""
    deals = live.kept_deals(opportunities, accounts, start, end, as_of).where(F.col("currency") != "USD")
    joined = live.with_fx(deals, fx_rates)
    per_deal = joined.groupBy("opp_id").agg(
        F.count_if("rate_matched").alias("matches"), F.max("rate").alias("close_rate"))
    single = per_deal.where((F.col("matches") == 1) & F.col("close_rate").isNotNull() & (F.col("close_rate") != 0))
    one_rate = deals.join(single, "opp_id")
    rates = latest_rates(fx_rates, as_of)
    rows = one_rate.join(rates, "currency", "left")
    native = money.native_total(live.NATIVE_AMOUNTS)
    out = rows.groupBy(F.trunc("close_date", "MM").alias("period"), "currency").agg(
        F.count_distinct("opp_id").alias("deals"),
        F.sum(F.round(native / F.col("close_rate"), 2)).cast("decimal(30,2)").alias("usd_at_close"),
        F.sum(F.round(native / F.col("latest_rate"), 2)).cast("decimal(30,2)").alias("usd_at_latest"),
    )
    return out.withColumn("difference", (F.col("usd_at_latest") - F.col("usd_at_close")).cast("decimal(31,2)"))


def rates_in_force(fx_rates: DataFrame) -> DataFrame:
    """``currency, in_force_from, in_force_until, rate``: each usable rate until the next one starts.

    Of several rates with one start date the last modified counts. ``in_force_until`` is exclusive.
    """
    usable = fx_rates.where("start_date IS NOT NULL AND rate <> 0")
    dated = usable.groupBy("currency", F.col("start_date").alias("in_force_from")).agg(
        F.max_by("rate", F.struct("modified_at", "rate_id")).alias("rate"))
    after = Window.partitionBy("currency").orderBy("in_force_from")
    return dated.withColumn("in_force_until", F.lead("in_force_from", 1, dt.date(9999, 12, 31)).over(after))


def fx_rate_misstatement(opportunities: DataFrame, accounts: DataFrame, fx_rates: DataFrame, bookings: DataFrame,
                         start, end, as_of) -> DataFrame:
    """Reported value of foreign-currency deals against their value at the rate in force on the close date.

    ``bookings`` are the live bookings of the same dates, in which a deal repeats if its month has
    several rates. The rates' periods don't overlap, so each deal meets one at most.
    """
    deals = live.kept_deals(opportunities, accounts, start, end, as_of).where(F.col("currency") != "USD").select(
        F.trunc("close_date", "MM").alias("period"), "currency", "close_date", money.native_total(live.NATIVE_AMOUNTS).alias("native"))
    priced = deals.join(rates_in_force(fx_rates).withColumnRenamed("currency", "rate_currency"),
                        F.expr("currency = rate_currency AND close_date >= in_force_from AND close_date < in_force_until"), "left")
    in_force = priced.groupBy("period", "currency").agg(
        F.count("*").alias("deals"), F.count_if(F.col("rate").isNull()).alias("unpriced"),
        F.coalesce(F.sum(F.round(F.col("native") / F.col("rate"), 2)), F.lit(0)).cast("decimal(30,2)").alias("in_force_usd"))
    reported = bookings.where(F.col("native_currency") != "USD").groupBy("period", F.col("native_currency").alias("currency")).agg(
        F.sum("total_acv_usd").cast("decimal(30,6)").alias("reported_usd"))
    return in_force.join(reported, ["period", "currency"]).select(
        "period", "currency", "deals", "unpriced", "reported_usd", "in_force_usd",
        (F.col("reported_usd") - F.col("in_force_usd")).cast("decimal(31,6)").alias("misstatement"))


def finance_overrides_apply(bookings: DataFrame, overrides: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Apply each deal's latest approved correction of total ACV and geo to live bookings.

    Overrides key on the CRM deal id; bookings carry the CRM reference, so overrides are
    first mapped through the deal table. One output row per booking row.
    """
    refs = opportunities.select("opp_id", "opp_ref")
    latest = overrides.groupBy("opp_id").agg(
        F.max_by(F.struct("override_id", "total_acv_usd", "geo"), F.struct("approved_at", "override_id")).alias("o"))
    by_ref = latest.join(refs, "opp_id").select(F.col("opp_ref").alias("ref"), "o")
    rows = bookings.join(by_ref, bookings["opp_id"] == F.col("ref"), "left")
    new_total = F.col("o.total_acv_usd").cast("decimal(20,6)")
    new_geo = F.col("o.geo")
    return rows.select(
        bookings["opp_id"], "period",
        F.coalesce(new_geo, bookings["geo"]).alias("geo"),
        F.coalesce(new_total, bookings["total_acv_usd"]).cast("decimal(20,6)").alias("total_acv_usd"),
        (new_total.isNotNull() | new_geo.isNotNull()).alias("overridden"),
        F.col("o.override_id").alias("override_id"),
    )
