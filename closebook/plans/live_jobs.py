"""Named jobs over the CRM tables: the live build and its detail reports.

Each job takes a session and the folder holding the warehouse tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.config import GEO_SUMMARY_PRODUCTS
from closebook.operators import live
from closebook.plans import defaults as D
from closebook.sources.tables import Tables


def live_bookings_history(spark: SparkSession, tables_dir: str, skip_months: DataFrame | None = None) -> DataFrame:
    """Live bookings over the whole history window (input of the merge and reports)."""
    t = Tables(spark, tables_dir)
    return live.live_bookings(t.opportunities, t.accounts, t.opportunity_periods, t.fx_rates,
                              D.HISTORY_START, D.HISTORY_END, D.AS_OF, skip_months=skip_months)


def live_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed deals of the open month from the CRM, in USD, newest close first."""
    t = Tables(spark, tables_dir)
    df = live.live_bookings(t.opportunities, t.accounts, t.opportunity_periods, t.fx_rates,
                            D.OPEN_MONTH_START, D.OPEN_MONTH_END, D.AS_OF)
    return live.order_deals(df)


def first_period_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-period NACV and uplift per deal, each the independent maximum."""
    return live.first_period_values(Tables(spark, tables_dir).opportunity_periods)


def deal_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage flags and derived labels of every CRM deal that has an account."""
    t = Tables(spark, tables_dir)
    return live.deal_classification(t.opportunities, t.accounts, t.opportunity_periods)


def fx_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal's native total in USD at the rate dated the first of its close month."""
    t = Tables(spark, tables_dir)
    return live.fx_conversion(t.opportunities, t.fx_rates)


def live_geo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-month check totals by geo over the check's product subset, largest first."""
    t = Tables(spark, tables_dir)
    df = live.live_geo_summary(t.opportunities, t.accounts, t.fx_rates, D.OPEN_MONTH_START,
                               D.OPEN_MONTH_END, D.AS_OF, GEO_SUMMARY_PRODUCTS)
    return df.orderBy(df.total_acv_usd.desc_nulls_last(), df.geo.asc_nulls_first())


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return; tests compare the jobs with them.
# Amounts are converted in integer cents and rate millionths so that rounding is
# exact half-up, independent of floating point.
# ---------------------------------------------------------------------------

def _duck_usd(amount: str) -> str:
    cents = f"CAST(coalesce({amount}, 0) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) * 1000000 + d.rm) // (2 * d.rm)) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL(20,6))")


def _duck_live_select(start: str, end: str, as_of: str) -> str:
    from closebook.config import PRODUCTS

    amounts = []
    for p in PRODUCTS:
        amounts.append(f"{_duck_usd('d.' + p + '_expansion_upsell')} AS {p}_sl")
        amounts.append(f"{_duck_usd('d.' + p + '_uplift')} AS {p}_cpi")
    amounts.append(f"{_duck_usd('d.services_acv')} AS advisory_services_acv")
    amounts.append(f"{_duck_usd('d.support_acv')} AS support_acv")
    native = " + ".join(f"coalesce(d.{c}, 0)" for c in live.NATIVE_AMOUNTS)
    return f"""
WITH fpv AS (
  SELECT opp_id, max(nacv) AS nacv, max(uplift) AS uplift
  FROM opportunity_periods WHERE period_number = 1 GROUP BY opp_id
), d AS (
  SELECT o.*, a.ucid, a.account_name, a.geo AS account_geo, a.tier, f.nacv, f.uplift,
         coalesce(r.rate, 1) AS fx_rate,
         CAST(coalesce(nullif(r.rate, 0), 1) * 1000000 AS HUGEINT) AS rm
  FROM opportunities o
  JOIN accounts a ON a.account_id = o.account_id
  LEFT JOIN fpv f ON f.opp_id = o.opp_id
  LEFT JOIN fx_rates r ON r.currency = o.currency AND r.start_date IS NOT NULL
       AND r.start_date = date_trunc('month', o.close_date)
  WHERE upper(rtrim(o.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON', 'STAGE 4 - CLOSED PENDING', '6 - CLOSED/PENDING')
    AND o.close_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND o.close_date <= last_day(DATE '{as_of}' + INTERVAL 2 MONTH)
    AND o.is_deleted = false
)
SELECT d.ucid, d.account_name, d.uoid, d.opp_ref AS opp_id, last_day(d.close_date) AS eom, d.close_date,
  d.account_geo AS geo, d.tier,
  CASE WHEN upper(rtrim(d.tier, ' ')) IN ('TIER 1', 'TIER 2') THEN 'Enterprise' ELSE 'Non-Enterprise' END AS enterprise_flag,
  CASE WHEN coalesce(d.uplift, 0) > 0 AND (coalesce(d.nacv, 0) = 0 OR coalesce(d.nacv, 0) = coalesce(d.uplift, 0))
       THEN 'CPI' ELSE 'Core' END AS segment,
  CASE WHEN coalesce(d.via_reseller, false) THEN 'Reseller'
       WHEN d.lead_source ILIKE '%artner%' THEN 'Partner' ELSE 'Direct' END AS fulfillment_channel,
  CASE WHEN upper(rtrim(d.deal_type, ' ')) = 'NEW BUSINESS' THEN 'New' ELSE 'Existing' END AS new_vs_existing,
  d.deal_type, d.stage,
  upper(rtrim(d.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON') AS is_closed_won,
  upper(rtrim(d.stage, ' ')) IN ('STAGE 4 - CLOSED PENDING', '6 - CLOSED/PENDING') AS is_closed_pending,
  CAST(d.fx_rate AS DECIMAL(12,6)) AS fx_rate, d.currency AS native_currency,
  {_duck_usd('d.nacv')} AS nacv_usd, {_duck_usd('d.uplift')} AS nacv_uplift_usd,
  {', '.join(amounts)},
  {_duck_usd(native)} AS total_acv_usd,
  'live' AS data_source, CAST(date_trunc('month', d.close_date) AS DATE) AS period
FROM d"""


LIVE_BOOKINGS_OPEN_MONTH_SQL = _duck_live_select("2026-06-01", "2026-06-30", "2026-06-15")
LIVE_BOOKINGS_HISTORY_SQL = _duck_live_select("2023-01-01", "2026-06-30", "2026-06-15")

FIRST_PERIOD_VALUES_SQL = """
SELECT opp_id, max(nacv) AS nacv, max(uplift) AS uplift
FROM opportunity_periods WHERE period_number = 1 GROUP BY opp_id"""

FX_CONVERSION_SQL = f"""
WITH o AS (SELECT opp_id, currency, close_date, CAST({' + '.join(f'coalesce({c}, 0)' for c in live.NATIVE_AMOUNTS)}
                  AS DECIMAL(20,2)) AS total_native FROM opportunities),
d AS (SELECT o.*, CAST(date_trunc('month', o.close_date) AS DATE) AS rate_month, r.rate,
             CAST(coalesce(nullif(r.rate, 0), 1) * 1000000 AS HUGEINT) AS rm
      FROM o LEFT JOIN fx_rates r ON r.currency = o.currency AND r.start_date IS NOT NULL
           AND r.start_date = date_trunc('month', o.close_date))
SELECT opp_id, currency AS native_currency, rate_month, CAST(coalesce(rate, 1) AS DECIMAL(12,6)) AS fx_rate,
  total_native,
  CAST(CAST(sign(CAST(total_native * 100 AS HUGEINT)) * ((2 * abs(CAST(total_native * 100 AS HUGEINT)) * 1000000 + rm)
       // (2 * rm)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS total_acv_usd
FROM d"""

ORPHAN_DEALS_SQL = """
SELECT o.opp_id, o.account_id, o.close_date, o.stage,
  CASE WHEN o.account_id IS NULL THEN 'no_account_id' ELSE 'unknown_account' END AS reason
FROM opportunities o
WHERE upper(rtrim(o.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON', 'STAGE 4 - CLOSED PENDING', '6 - CLOSED/PENDING')
  AND o.close_date BETWEEN DATE '2023-01-01' AND DATE '2026-06-30'
  AND o.close_date <= DATE '2026-08-31' AND o.is_deleted = false
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = o.account_id)"""

DEAL_CLASSIFICATION_SQL = """
WITH f AS (SELECT opp_id, max(nacv) AS nacv, max(uplift) AS uplift FROM opportunity_periods WHERE period_number = 1
           GROUP BY opp_id)
SELECT o.opp_id,
  coalesce(upper(rtrim(o.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON'), false) AS is_closed_won,
  coalesce(upper(rtrim(o.stage, ' ')) IN ('STAGE 4 - CLOSED PENDING', '6 - CLOSED/PENDING'), false) AS is_closed_pending,
  CASE WHEN upper(rtrim(a.tier, ' ')) IN ('TIER 1', 'TIER 2') THEN 'Enterprise' ELSE 'Non-Enterprise' END
    AS enterprise_flag,
  CASE WHEN coalesce(f.uplift, 0) > 0 AND (coalesce(f.nacv, 0) = 0 OR coalesce(f.nacv, 0) = coalesce(f.uplift, 0))
       THEN 'CPI' ELSE 'Core' END AS segment,
  CASE WHEN coalesce(o.via_reseller, false) THEN 'Reseller'
       WHEN o.lead_source ILIKE '%artner%' THEN 'Partner' ELSE 'Direct' END AS fulfillment_channel,
  CASE WHEN upper(rtrim(o.deal_type, ' ')) = 'NEW BUSINESS' THEN 'New' ELSE 'Existing' END AS new_vs_existing
FROM opportunities o JOIN accounts a ON a.account_id = o.account_id LEFT JOIN f ON f.opp_id = o.opp_id"""
