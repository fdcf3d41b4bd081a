"""The live build: closed deals for a date range from the CRM tables, in US dollars.

Plan shape: the deal filters run first and reach the Parquet scan (close-date range,
deletion flag); first-period rows are narrowed to the kept deals by a semi-join and
aggregated before they are joined (partial aggregation map-side, one shuffle on
``opp_id``); accounts join by shuffle or
broadcast as AQE decides; the small, fixed-size rate table is broadcast after a size
check. No Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import LiveConfig, PRODUCTS
from closebook.functions import classify, money
from closebook.schemas import AMOUNT_TYPE, LIVE_COLUMNS, conform

DateLike = dt.date | str | Column


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def native_amount_columns(products: tuple[str, ...] = PRODUCTS) -> list[tuple[str, str]]:
    """(CRM column, bookings column) for the 32 product amounts."""
    pairs: list[tuple[str, str]] = []
    for p in products:
        pairs += [(f"{p}_expansion_upsell", f"{p}_sl"), (f"{p}_uplift", f"{p}_cpi")]
    pairs += [("services_acv", "advisory_services_acv"), ("support_acv", "support_acv")]
    return pairs


NATIVE_AMOUNTS: list[str] = [src for src, _ in native_amount_columns()]


def horizon_end(as_of: DateLike, months: int = 2) -> Column:
    """Last day of the month ``months`` after the as-of date's month."""
    return F.last_day(F.add_months(_date(as_of), months))


def closed_deal_filter(start: DateLike, end: DateLike | None, as_of: DateLike,
                       cfg: LiveConfig = LiveConfig()) -> Column:
    """Stage, date range, horizon and deletion filters of the live build.

    ``end`` defaults to the last day of ``start``'s month. A null deletion flag drops
    the deal, as a comparison with null does in SQL.
    """
    end_col = F.last_day(_date(start)) if end is None else _date(end)
    won, pending = classify.stage_flags(F.col("stage"), cfg)
    return (
        (won | pending)
        & F.col("close_date").between(_date(start), end_col)
        & (F.col("close_date") <= horizon_end(as_of, cfg.horizon_months))
        & (F.col("is_deleted") == F.lit(False))
    )


def first_period_values(period_values: DataFrame) -> DataFrame:
    """One row per deal with first-period rows: the largest NACV and the largest uplift.

    The two maxima are taken independently and may come from different rows; nulls are
    ignored. Repeated rows change nothing.
    """
    return (
        period_values.where(F.col("period_number") == 1)
        .groupBy("opp_id")
        .agg(F.max("nacv").alias("nacv"), F.max("uplift").alias("uplift"))
    )


def monthly_rates(fx_rates: DataFrame) -> DataFrame:
    """Rates that can match a deal: dated rows only, keyed by currency and start date."""
    return fx_rates.where(F.col("start_date").isNotNull()).select(
        F.col("currency").alias("rate_currency"),
        F.col("start_date").cast("date").alias("rate_start"),
        F.col("rate").cast("decimal(12,6)").alias("rate"),
    )


def with_fx(deals: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Left join each deal to the rates dated the first of its close month.

    An exact match, not an as-of join: a rate dated mid-month never matches, and two
    rates for one month give the deal twice. Adds ``rate_month``, ``rate``,
    ``fx_rate`` and ``fx_divisor``.
    """
    rates = monthly_rates(fx_rates)
    joined = deals.withColumn("rate_month", F.trunc("close_date", "MM")).join(
        rates,
        (F.col("currency") == F.col("rate_currency")) & (F.col("rate_month") == F.col("rate_start")),
        "left",
    )
    return joined.withColumn("rate_matched", F.col("rate_start").isNotNull()).drop(
        "rate_currency", "rate_start").withColumns({
        "fx_rate": money.reported_rate(F.col("rate")),
        "fx_divisor": money.divisor(F.col("rate")),
    })


def kept_deals(opportunities: DataFrame, accounts: DataFrame, start: DateLike, end: DateLike | None,
               as_of: DateLike, cfg: LiveConfig = LiveConfig()) -> DataFrame:
    """Deals the live build keeps, one row per deal, joined to their account."""
    deals = opportunities.where(closed_deal_filter(start, end, as_of, cfg))
    acct = accounts.select(
        "account_id", "ucid", "account_name", F.col("geo").alias("account_geo"), "tier",
    )
    return deals.join(acct, "account_id", "inner")


def live_bookings(opportunities: DataFrame, accounts: DataFrame, period_values: DataFrame,
                  fx_rates: DataFrame, start: DateLike, end: DateLike | None, as_of: DateLike,
                  cfg: LiveConfig = LiveConfig(), skip_months: DataFrame | None = None) -> DataFrame:
    """Closed deals in ``[start, end]`` converted to USD, in the live bookings shape.

    Unordered; see :func:`order_deals`. Each matched rate row gives one output row.
    ``skip_months`` (a ``period`` column of month starts, such as the locked months) drops
    those months' deals first, before any aggregation or rate join, so a
    merge only builds the months it will use. It has one row per month and is broadcast.
    """
    if skip_months is not None:
        skip = F.broadcast(skip_months.select(F.col("period").alias("_skip_month")))
        opportunities = opportunities.join(skip, F.trunc("close_date", "MM") == F.col("_skip_month"), "left_anti")
    deals = kept_deals(opportunities, accounts, start, end, as_of, cfg)
    # Only the kept deals' period rows are aggregated: a one-month build never
    # aggregates the whole contract-period history.
    closed = opportunities.where(closed_deal_filter(start, end, as_of, cfg)).select("opp_id")
    relevant = period_values.join(closed, "opp_id", "left_semi")
    deals = deals.join(first_period_values(relevant), "opp_id", "left")
    deals = with_fx(deals, fx_rates)
    # The 34 conversions are written as SQL text: one expression string per column keeps
    # planning cheap; Spark compiles them into the same generated code either way.
    usd = {dst: _usd_sql(src) for src, dst in native_amount_columns(cfg.products)}
    total_native = " + ".join(f"coalesce({src}, 0)" for src, _ in native_amount_columns(cfg.products))
    won, pending = classify.stage_flags(F.col("stage"), cfg)
    out = deals.select(
        "*",
        classify.enterprise_flag(F.col("tier")).alias("enterprise_flag"),
        classify.segment(F.col("nacv"), F.col("uplift")).alias("segment"),
        classify.fulfillment_channel(F.col("via_reseller"), F.col("lead_source"), cfg).alias("fulfillment_channel"),
        classify.new_vs_existing(F.col("deal_type"), cfg).alias("new_vs_existing_label"),
        won.alias("is_closed_won"), pending.alias("is_closed_pending"),
    ).selectExpr(
        "ucid", "account_name", "uoid", "opp_ref AS opp_id", "last_day(close_date) AS eom", "close_date",
        "account_geo AS geo", "tier", "enterprise_flag", "segment", "fulfillment_channel",
        "new_vs_existing_label AS new_vs_existing", "deal_type", "stage", "is_closed_won", "is_closed_pending",
        "fx_rate", "currency AS native_currency",
        f"{_usd_sql('nacv')} AS nacv_usd", f"{_usd_sql('uplift')} AS nacv_uplift_usd",
        *[f"{sql} AS {name}" for name, sql in usd.items()],
        f"{_usd_sql(f'CAST({total_native} AS decimal(20,2))')} AS total_acv_usd",
        "'live' AS data_source", "trunc(close_date, 'MM') AS period",
    )
    return conform(out, LIVE_COLUMNS)


def _usd_sql(amount: str) -> str:
    """SQL of :func:`money.to_usd` at cents, as a bookings amount."""
    return f"CAST(round(coalesce({amount}, 0) / fx_divisor, 2) AS {AMOUNT_TYPE})"


def order_deals(bookings: DataFrame) -> DataFrame:
    """Newest close date first, then business deal key with nulls first."""
    return bookings.orderBy(F.col("close_date").desc(), F.col("uoid").asc_nulls_first())


def deal_classification(opportunities: DataFrame, accounts: DataFrame, period_values: DataFrame,
                        cfg: LiveConfig = LiveConfig()) -> DataFrame:
    """Won/pending flags and the four derived labels for every deal that has an account."""
    deals = opportunities.join(accounts.select("account_id", "tier"), "account_id", "inner")
    deals = deals.join(first_period_values(period_values), "opp_id", "left")
    won, pending = classify.stage_flags(F.col("stage"), cfg)
    return deals.select(
        "opp_id",
        won.alias("is_closed_won"), pending.alias("is_closed_pending"),
        classify.enterprise_flag(F.col("tier")).alias("enterprise_flag"),
        classify.segment(F.col("nacv"), F.col("uplift")).alias("segment"),
        classify.fulfillment_channel(F.col("via_reseller"), F.col("lead_source"), cfg).alias("fulfillment_channel"),
        classify.new_vs_existing(F.col("deal_type"), cfg).alias("new_vs_existing"),
    )


def fx_conversion(opportunities: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every deal's native total converted at the rate dated the first of its close month."""
    total_native = money.native_total(NATIVE_AMOUNTS)
    deals = opportunities.select("opp_id", "currency", "close_date", total_native.alias("total_native"))
    joined = with_fx(deals, fx_rates)
    return joined.select(
        "opp_id",
        F.col("currency").alias("native_currency"),
        "rate_month",
        "fx_rate",
        "total_native",
        money.to_usd(F.col("total_native"), F.col("fx_divisor")).cast("decimal(20,2)").alias("total_acv_usd"),
    )


def live_geo_summary(opportunities: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                     start: DateLike, end: DateLike | None, as_of: DateLike,
                     products: tuple[str, ...], cfg: LiveConfig = LiveConfig()) -> DataFrame:
    """Check totals by account geo over a product subset, rounded to whole dollars.

    Counts distinct business deal keys and won rows; sums unrounded USD over won and
    pending rows and rounds once. Null geo is its own group. Rate duplicates repeat rows.
    """
    deals = with_fx(kept_deals(opportunities, accounts, start, end, as_of, cfg), fx_rates)
    cols = [f"{p}_expansion_upsell" for p in products] + [f"{p}_uplift" for p in products]
    cols += ["services_acv", "support_acv"]
    native = money.native_total(cols, precision=22)
    # Carried to 12 places: exact enough that the rounded sum does not depend on it.
    usd = (native / F.col("fx_divisor")).cast("decimal(32,12)")
    won, _ = classify.stage_flags(F.col("stage"), cfg)
    return (
        deals.select(F.col("account_geo").alias("geo"), "uoid", won.alias("won"), usd.alias("usd"))
        .groupBy("geo")
        .agg(
            F.count_distinct("uoid").alias("deal_count"),
            F.count_if("won").alias("closed_won_deals"),
            F.round(F.sum("usd"), 0).cast("decimal(38,0)").alias("total_acv_usd"),
        )
    )
