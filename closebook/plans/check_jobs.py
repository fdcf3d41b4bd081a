"""Named jobs for data-quality reports, source reconciliations and the publish gate."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import checks, live, periods, quality
from closebook.plans import defaults as D
from closebook.plans.flash_jobs import INGEST
from closebook.plans.live_jobs import LIVE_BOOKINGS_HISTORY_SQL as _LIVE_HISTORY
from closebook.plans.live_jobs import live_bookings_history
from closebook.plans.merge_jobs import flash_rows
from closebook.operators import flash
from closebook.schemas import MERGED_COLUMNS
from closebook.session import cut_lineage, new_workspace
from closebook.sources.tables import Tables

log = logging.getLogger(__name__)


def _history(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t, (D.HISTORY_START, D.HISTORY_END, D.AS_OF)


# CRM data quality --------------------------------------------------------------------

def orphan_deals(spark, tables_dir):
    """Closed deals dropped from the live build because their account is missing."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.orphan_deals(t.opportunities, t.accounts, s, e, a)


def period_value_duplicates(spark, tables_dir):
    """Deals with several first-period value rows."""
    return quality.period_value_duplicates(Tables(spark, tables_dir).opportunity_periods)


def nacv_product_gap(spark, tables_dir):
    """Kept deals with zero or missing NACV but non-zero product amounts."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.nacv_product_gap(t.opportunities, t.accounts, t.opportunity_periods, s, e, a)


def duplicate_uoid_report(spark, tables_dir):
    """Business deal keys shared by several kept deals."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.duplicate_uoid_report(t.opportunities, t.accounts, s, e, a)


def shared_customer_keys(spark, tables_dir):
    """Customer keys held by several CRM accounts."""
    t = Tables(spark, tables_dir)
    return quality.shared_customer_keys(t.accounts, t.opportunities)


def live_horizon(spark, tables_dir):
    """Deals kept for May to December 2026, cut by the two-month horizon."""
    import datetime as dt
    t = Tables(spark, tables_dir)
    return quality.live_horizon(t.opportunities, t.accounts, dt.date(2026, 5, 1), dt.date(2026, 12, 31), D.AS_OF)


def bookings_by_currency(spark, tables_dir):
    """Monthly live bookings by deal currency."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.bookings_by_currency(t.opportunities, t.accounts, t.fx_rates, s, e, a)


def fx_issues(spark, tables_dir):
    """Missing, mid-month, duplicate, zero and null rates affecting kept deals."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.fx_issues(t.opportunities, t.accounts, t.fx_rates, s, e, a)


def fx_rate_sensitivity(spark, tables_dir):
    """USD at the close-month rate versus the latest rate, per month and currency."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.fx_rate_sensitivity(t.opportunities, t.accounts, t.fx_rates, s, e, a)


def fx_rate_misstatement(spark, tables_dir):
    """How far missing, misdated, duplicate and zero rates misstate live bookings, per month and currency."""
    t, (s, e, a) = _history(spark, tables_dir)
    return quality.fx_rate_misstatement(t.opportunities, t.accounts, t.fx_rates, live_bookings_history(spark, tables_dir), s, e, a)


def finance_overrides_apply(spark, tables_dir):
    """Live bookings with finance-approved corrections of total ACV and geo applied."""
    t = Tables(spark, tables_dir)
    return quality.finance_overrides_apply(live_bookings_history(spark, tables_dir), t.finance_overrides,
                                           t.opportunities)


# Source reconciliation -----------------------------------------------------------------

def _locked_month(spark, tables_dir):
    """(flash rows, locks, latest locked month, its winning rows, its live rows)."""
    flash_df = flash_rows(spark, tables_dir)
    locks = periods.period_locks(flash_df)
    m = checks.latest_locked_period(locks)
    t = Tables(spark, tables_dir)
    live_month = live.live_bookings(t.opportunities, t.accounts, t.opportunity_periods, t.fx_rates,
                                    m or D.OPEN_MONTH_START, None, D.AS_OF)
    if m is None:  # nothing is locked, so nothing is compared
        live_month = live_month.limit(0)
    return flash_df, locks, m, checks.winning_rows(flash_df, locks, m), live_month


def live_vs_flash(spark, tables_dir):
    """Geo totals of the latest locked month: live build against its winning upload."""
    _, _, m, f, lv = _locked_month(spark, tables_dir)
    return checks.live_vs_flash(f, lv, m)


def flash_vs_live_deals(spark, tables_dir):
    """Deal-level comparison of the latest locked month."""
    _, _, m, f, lv = _locked_month(spark, tables_dir)
    return checks.flash_vs_live_deals(f, lv, m)


def live_flash_gap_drivers(spark, tables_dir):
    """Each locked month's gap between live value and its upload, split into causes that add up to it."""
    t = Tables(spark, tables_dir)
    locks = periods.known_locks(periods.period_locks(flash_rows(spark, tables_dir)))
    from_flash = periods.locked_rows(flash_rows(spark, tables_dir), locks).select("period", "opp_id", "total_acv_usd")
    months = F.broadcast(locks.select("period"))  # one row per month
    bookings = cut_lineage(live_bookings_history(spark, tables_dir).join(months, "period", "left_semi")
                           .select("period", "opp_id", "geo", "native_currency", "total_acv_usd"))
    corrected = quality.finance_overrides_apply(bookings, t.finance_overrides, t.opportunities)
    return checks.gap_drivers(from_flash, bookings, corrected)


# Publish gate ---------------------------------------------------------------------------

def run_checks(spark: SparkSession, tables_dir: str, merged: DataFrame) -> DataFrame:
    """The four pre-publish checks over ``merged`` as rows ``(check_name, failures, passed, published)``.

    Locks and winning upload rows are read back from ``merged`` itself (its flash rows are
    exactly the winning rows of the locked months), so the checks judge the data that
    would be written. Each check contributes tagged rows to one union, and a single
    aggregation counts failures and examined items per check.
    """
    t = Tables(spark, tables_dir)
    from_flash = merged.where(F.col("data_source") == "flash")
    locks = from_flash.select("period", "upload_id").distinct()
    m = checks.latest_locked_period(locks)
    present = merged.select("period").distinct()
    unlocked = present.join(locks.select("period"), "period", "left_anti")
    issues = quality.fx_issues(t.opportunities, t.accounts, t.fx_rates, D.HISTORY_START, D.HISTORY_END, D.AS_OF)
    fx_fail = issues.join(unlocked.withColumnRenamed("period", "rate_month"), "rate_month", "left_semi")
    sources = merged.groupBy("period").agg(F.count_distinct("data_source").alias("n"))
    catalog = flash.file_catalog(t.sheet_rows, INGEST)
    winning_files = catalog.join(locks.select("upload_id").distinct(), "upload_id", "left_semi")

    def tagged(name: str, df: DataFrame, failed, examined: bool) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), failed.alias("failed"), F.lit(examined).alias("examined"))

    parts = [
        tagged("fx_rates", fx_fail, F.lit(True), False),
        tagged("fx_rates", unlocked, F.lit(False), True),
        tagged("single_source", sources, F.col("n") > 1, True),
        tagged("loaded_files", winning_files, F.col("status") != "loaded", True),
    ]
    if m is not None:  # without a locked month the check examines nothing, and so fails
        live_month = live.live_bookings(t.opportunities, t.accounts, t.opportunity_periods, t.fx_rates, m, None, D.AS_OF)
        lvf = checks.live_vs_flash(from_flash.where(F.col("period") == F.lit(m)), live_month, m)
        parts.append(tagged("live_vs_flash", lvf, ~F.col("passed"), True))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("check_name").agg(
        F.count_if("failed").alias("failures"), F.count_if("examined").alias("examined")).collect()
    found = {r["check_name"]: (r["failures"], r["examined"]) for r in counts}
    order = ["fx_rates", "live_vs_flash", "single_source", "loaded_files"]
    return checks.summarize_checks(spark, {name: found.get(name, (0, 0)) for name in order})


def publish(spark: SparkSession, merged: DataFrame, report: DataFrame, target: str) -> None:
    """Write ``merged`` to ``target`` only if every check passed; otherwise raise.

    The data is written to a staging folder beside the target and renamed into place
    in one filesystem operation, so readers never see a partial publish.
    """
    rows = report.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed or not rows:
        raise checks.PublishBlocked(f"publish blocked; failed checks: {', '.join(failed) or 'none run'}")
    staging = f"{target}.staging-{uuid.uuid4().hex[:8]}"
    merged.write.partitionBy("period").parquet(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    if not src.getFileSystem(conf).rename(src, jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move {staging} to {target}")


def publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check unified bookings and publish them only when every check passes.

    Returns the check report. The checked data is materialised once (a reliable
    checkpoint) and that same data is what gets written. A failed gate is logged and
    reported; :func:`publish` raises for callers that must stop.
    """
    from closebook.plans.merge_jobs import merged_frame

    merged = cut_lineage(merged_frame(spark, tables_dir).select(*MERGED_COLUMNS))
    report = run_checks(spark, tables_dir, merged)
    try:
        publish(spark, merged, report, f"{new_workspace(spark, 'published')}/bookings")
    except checks.PublishBlocked as err:
        log.warning("%s", err)
    return report


# ---------------------------------------------------------------------------
# DuckDB statements of what some of the jobs above return; tests compare the jobs with them.
# ---------------------------------------------------------------------------

_KEPT_DEALS = """
  kept AS (SELECT o.*, a.ucid, a.geo AS account_geo FROM opportunities o JOIN accounts a ON a.account_id = o.account_id
    WHERE upper(rtrim(o.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON', 'STAGE 4 - CLOSED PENDING',
                                         '6 - CLOSED/PENDING')
      AND o.close_date BETWEEN DATE '2023-01-01' AND DATE '2026-06-30'
      AND o.close_date <= DATE '2026-08-31' AND o.is_deleted = false)"""

DUPLICATE_UOID_REPORT_SQL = f"""
WITH {_KEPT_DEALS}
SELECT uoid, count(*) AS deals, list_sort(list(opp_ref)) AS opp_ids FROM kept WHERE uoid IS NOT NULL
GROUP BY uoid HAVING count(*) >= 2"""

SHARED_CUSTOMER_KEYS_SQL = """
WITH d AS (SELECT account_id, count(*) AS n FROM opportunities GROUP BY account_id)
SELECT a.ucid, count(*) AS accounts, list_sort(list(a.account_id)) AS account_ids,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS deals
FROM accounts a LEFT JOIN d ON d.account_id = a.account_id
WHERE a.ucid IS NOT NULL GROUP BY a.ucid HAVING count(*) >= 2"""

PERIOD_VALUE_DUPLICATES_SQL = """
WITH p AS (SELECT opp_id, nacv, uplift FROM opportunity_periods WHERE period_number = 1),
m AS (SELECT opp_id, count(*) AS n, count(DISTINCT {'n': nacv, 'u': uplift}) AS dv, max(nacv) AS mn, max(uplift) AS mu
      FROM p GROUP BY opp_id HAVING count(*) >= 2)
SELECT m.opp_id, m.n AS rows, m.dv AS distinct_values, m.mn AS max_nacv, m.mu AS max_uplift,
  NOT bool_or(p.nacv IS NOT DISTINCT FROM m.mn AND p.uplift IS NOT DISTINCT FROM m.mu) AS split
FROM m JOIN p USING (opp_id) GROUP BY ALL"""

FX_ISSUES_SQL = f"""
WITH {_KEPT_DEALS},
  g AS (SELECT currency, CAST(date_trunc('month', close_date) AS DATE) AS rate_month, count(DISTINCT opp_id) AS deals
        FROM kept WHERE currency <> 'USD' GROUP BY ALL),
  s AS (SELECT g.*,
          (SELECT count(*) FROM fx_rates r WHERE r.currency = g.currency AND r.start_date = g.rate_month) AS on_first,
          (SELECT count(*) FROM fx_rates r WHERE r.currency = g.currency AND date_trunc('month', r.start_date) = g.rate_month
             AND r.start_date <> g.rate_month) AS mid,
          (SELECT count(*) FROM fx_rates r WHERE r.currency = g.currency AND r.start_date = g.rate_month
             AND r.rate = 0) AS zero,
          (SELECT count(*) FROM fx_rates r WHERE r.currency = g.currency AND r.start_date = g.rate_month
             AND r.rate IS NULL) AS nul
        FROM g)
SELECT currency, rate_month, issue, deals FROM (
  SELECT currency, rate_month, 'missing' AS issue, deals FROM s WHERE on_first = 0
  UNION ALL SELECT currency, rate_month, 'mid_month', deals FROM s WHERE mid > 0
  UNION ALL SELECT currency, rate_month, 'duplicate', deals FROM s WHERE on_first > 1
  UNION ALL SELECT currency, rate_month, 'zero', deals FROM s WHERE zero > 0
  UNION ALL SELECT currency, rate_month, 'null_rate', deals FROM s WHERE nul > 0)"""

NACV_PRODUCT_GAP_SQL = f"""
WITH {_KEPT_DEALS},
  f AS (SELECT opp_id, max(nacv) AS nacv FROM opportunity_periods WHERE period_number = 1 GROUP BY opp_id)
SELECT * FROM (
  SELECT k.opp_ref AS opp_id, CAST(date_trunc('month', k.close_date) AS DATE) AS period,
    CAST(coalesce(f.nacv, 0) AS DECIMAL(18,2)) AS nacv_native,
    CAST({' + '.join(f'coalesce(k.{c}, 0)' for c in live.NATIVE_AMOUNTS)} AS DECIMAL(20,2)) AS product_native
  FROM kept k LEFT JOIN f ON f.opp_id = k.opp_id)
WHERE nacv_native = 0 AND product_native <> 0"""

LIVE_HORIZON_SQL = """
SELECT o.opp_ref AS opp_id, o.close_date, o.stage
FROM opportunities o JOIN accounts a ON a.account_id = o.account_id
WHERE upper(rtrim(o.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON', 'STAGE 4 - CLOSED PENDING', '6 - CLOSED/PENDING')
  AND o.close_date BETWEEN DATE '2026-05-01' AND DATE '2026-12-31'
  AND o.close_date <= DATE '2026-08-31' AND o.is_deleted = false"""

BOOKINGS_BY_CURRENCY_SQL = f"""
WITH {_KEPT_DEALS},
  d AS (SELECT k.opp_id, k.currency, CAST(date_trunc('month', k.close_date) AS DATE) AS period,
          CAST({' + '.join(f'coalesce(k.{c}, 0)' for c in live.NATIVE_AMOUNTS)} AS DECIMAL(20,2)) AS native,
          CAST(coalesce(nullif(r.rate, 0), 1) * 1000000 AS HUGEINT) AS rm
        FROM kept k LEFT JOIN fx_rates r ON r.currency = k.currency AND r.start_date IS NOT NULL
          AND r.start_date = date_trunc('month', k.close_date))
SELECT period, currency AS native_currency, count(DISTINCT opp_id) AS deals,
  CAST(sum(native) AS DECIMAL(30,2)) AS total_native,
  CAST(sum(CAST(sign(CAST(native * 100 AS HUGEINT)) * ((2 * abs(CAST(native * 100 AS HUGEINT)) * 1000000 + rm)
       // (2 * rm)) AS DECIMAL(38,0)) * 0.01) AS DECIMAL(30,6)) AS total_acv_usd
FROM d GROUP BY ALL"""

_SUMMARY_COLUMNS = [f"{p}_{k}" for p in ("arbor", "bramble", "garnet", "harbor", "iris", "juniper", "nimbus", "onyx")
                    for k in ("expansion_upsell", "uplift")] + ["services_acv", "support_acv"]

# Row values are carried in units of 1e-12 dollars (half-up at that place), summed
# exactly, then rounded half-up to whole dollars.
LIVE_GEO_SUMMARY_SQL = f"""
WITH k AS (SELECT o.*, a.geo AS account_geo FROM opportunities o JOIN accounts a ON a.account_id = o.account_id
    WHERE upper(rtrim(o.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON', 'STAGE 4 - CLOSED PENDING',
                                         '6 - CLOSED/PENDING')
      AND o.close_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
      AND o.close_date <= DATE '2026-08-31' AND o.is_deleted = false),
  d AS (SELECT k.account_geo AS geo, k.uoid, upper(rtrim(k.stage, ' ')) IN ('CLOSED WON', 'STAGE 5 - CLOSED WON') AS won,
          CAST(({' + '.join(f'coalesce(k.{c}, 0)' for c in _SUMMARY_COLUMNS)}) * 100 AS HUGEINT) AS cents,
          CAST(coalesce(nullif(r.rate, 0), 1) * 1000000 AS HUGEINT) AS rm
        FROM k LEFT JOIN fx_rates r ON r.currency = k.currency AND r.start_date IS NOT NULL
          AND r.start_date = date_trunc('month', k.close_date)),
  u AS (SELECT *, sign(cents) * ((2 * abs(cents) * CAST(10000000000000000 AS HUGEINT) + rm) // (2 * rm)) AS pico FROM d)
SELECT geo, count(DISTINCT uoid) AS deal_count, count(*) FILTER (WHERE won) AS closed_won_deals,
  CAST(sign(sum(pico)) * ((abs(sum(pico)) + 500000000000) // 1000000000000) AS DECIMAL(38,0)) AS total_acv_usd
FROM u GROUP BY geo"""

FINANCE_OVERRIDES_APPLY_SQL = f"""
WITH live AS ({_LIVE_HISTORY}),
  latest AS (SELECT opp_id, arg_max(override_id, (approved_at, override_id)) AS override_id FROM finance_overrides
             GROUP BY opp_id),
  o AS (SELECT op.opp_ref, f.override_id, f.total_acv_usd, f.geo FROM latest l
        JOIN finance_overrides f ON f.override_id = l.override_id JOIN opportunities op ON op.opp_id = l.opp_id)
SELECT live.opp_id, live.period, coalesce(o.geo, live.geo) AS geo,
  CAST(coalesce(CAST(o.total_acv_usd AS DECIMAL(20,6)), live.total_acv_usd) AS DECIMAL(20,6)) AS total_acv_usd,
  coalesce(o.total_acv_usd IS NOT NULL OR o.geo IS NOT NULL, false) AS overridden, o.override_id
FROM live LEFT JOIN o ON o.opp_ref = live.opp_id"""

FX_RATE_SENSITIVITY_SQL = f"""
WITH {_KEPT_DEALS},
  m AS (SELECT k.opp_id, k.currency, CAST(date_trunc('month', k.close_date) AS DATE) AS period,
          CAST({' + '.join(f'coalesce(k.{c}, 0)' for c in live.NATIVE_AMOUNTS)} AS DECIMAL(20,2)) AS native,
          count(r.rate_id) AS matches, max(r.rate) AS rate
        FROM kept k LEFT JOIN fx_rates r ON r.currency = k.currency AND r.start_date = date_trunc('month', k.close_date)
        WHERE k.currency <> 'USD' GROUP BY ALL),
  latest AS (SELECT currency, arg_max(rate, (start_date, rate_id)) AS latest_rate FROM fx_rates
             WHERE start_date IS NOT NULL AND start_date <= DATE '2026-06-15' AND rate IS NOT NULL AND rate <> 0
             GROUP BY currency),
  d AS (SELECT m.*, CAST(m.rate * 1000000 AS HUGEINT) AS rc, CAST(l.latest_rate * 1000000 AS HUGEINT) AS rl,
          CAST(m.native * 100 AS HUGEINT) AS cents
        FROM m LEFT JOIN latest l USING (currency) WHERE m.matches = 1 AND m.rate IS NOT NULL AND m.rate <> 0)
SELECT period, currency, count(DISTINCT opp_id) AS deals,
  CAST(sum(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + rc) // (2 * rc)) AS DECIMAL(38,0)) * 0.01) AS DECIMAL(30,2))
    AS usd_at_close,
  CAST(sum(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + rl) // (2 * rl)) AS DECIMAL(38,0)) * 0.01) AS DECIMAL(30,2))
    AS usd_at_latest,
  CAST(sum(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + rl) // (2 * rl)) AS DECIMAL(38,0)) * 0.01)
     - sum(CAST(sign(cents) * ((2 * abs(cents) * 1000000 + rc) // (2 * rc)) AS DECIMAL(38,0)) * 0.01) AS DECIMAL(31,2))
    AS difference
FROM d GROUP BY ALL"""
