"""Named jobs for ARR, headcount, ledger expense and efficiency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import arr, hr, ledger, reports
from closebook.plans import defaults as D
from closebook.plans.merge_jobs import merged_frame
from closebook.sources.tables import Tables


# ARR -------------------------------------------------------------------------------

def _balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).arr_balances


def latest_arr_snapshot(spark, tables_dir):
    """Every row of the newest ARR snapshot on or before the as-of date."""
    return arr.latest_snapshot(_balances(spark, tables_dir), D.AS_OF)


def arr_summary(spark, tables_dir):
    """Total ARR, paying customers and change per snapshot."""
    return arr.arr_summary(_balances(spark, tables_dir))


def arr_bridge(spark, tables_dir):
    """ARR momentum walk per snapshot."""
    return arr.arr_bridge(_balances(spark, tables_dir))


def net_revenue_retention(spark, tables_dir):
    """Rolling twelve-month GRR and NRR per snapshot."""
    return arr.net_revenue_retention(_balances(spark, tables_dir))


def customer_retention_detail(spark, tables_dir):
    """Customer-level twelve-month retention values."""
    return arr.customer_retention_detail(_balances(spark, tables_dir))


def bookings_to_arr_tieout(spark, tables_dir, as_of=D.AS_OF):
    """Each customer's net-new bookings of twelve months against the change in their ARR."""
    return arr.bookings_tieout(merged_frame(spark, tables_dir), _balances(spark, tables_dir), as_of)


def arr_by_geo_product(spark, tables_dir):
    """ARR and customers per snapshot, geo and product family."""
    return arr.arr_by_geo_product(_balances(spark, tables_dir))


def logo_counts(spark, tables_dir):
    """Paying, gained and lost customers per snapshot."""
    return arr.logo_counts(_balances(spark, tables_dir))


def arr_cohort_retention(spark, tables_dir):
    """Cohort retention curves by first paying snapshot."""
    return arr.arr_cohort_retention(_balances(spark, tables_dir))


def top_customers_by_arr(spark, tables_dir):
    """The 25 largest customers by ARR in the latest snapshot."""
    return arr.top_customers_by_arr(_balances(spark, tables_dir), D.AS_OF)


# Headcount -------------------------------------------------------------------------

def active_headcount(spark, tables_dir):
    """Active employees at each month end of the report window."""
    return hr.active_headcount(spark, Tables(spark, tables_dir).employees, D.REPORT_FIRST_MONTH,
                               D.REPORT_LAST_MONTH)


def headcount_by_unit_month(spark, tables_dir):
    """Active employees per normalised sales unit and month end."""
    return hr.headcount_by_unit(Tables(spark, tables_dir).employees, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH)


def attrition_by_month(spark, tables_dir):
    """Monthly leavers and attrition rate."""
    return hr.attrition_by_month(spark, Tables(spark, tables_dir).employees, D.REPORT_FIRST_MONTH,
                                 D.REPORT_LAST_MONTH)


def employee_data_issues(spark, tables_dir):
    """HR rows whose dates or department make headcount unreliable."""
    t = Tables(spark, tables_dir)
    return hr.employee_data_issues(t.employees, t.departments, D.AS_OF)


# Ledger ----------------------------------------------------------------------------

def department_rollup(spark, tables_dir):
    """Each department's root, depth and inherited function group."""
    return ledger.department_rollup(ledger.department_closure(Tables(spark, tables_dir).departments))


def sm_expense(spark, tables_dir):
    """Monthly sales and marketing expense."""
    t = Tables(spark, tables_dir)
    return ledger.sm_expense(t.ledger_lines, t.departments)


def department_expense_rollup(spark, tables_dir):
    """Monthly expense per department including its subtree."""
    t = Tables(spark, tables_dir)
    return ledger.department_expense_rollup(t.ledger_lines, t.departments)


def late_ledger_postings(spark, tables_dir):
    """Lines posted into a later accounting period than their posting date."""
    return ledger.late_ledger_postings(Tables(spark, tables_dir).ledger_lines)


def ledger_duplicate_lines(spark, tables_dir):
    """Line ids occurring more than once in the extract."""
    return ledger.ledger_duplicate_lines(Tables(spark, tables_dir).ledger_lines)


# Efficiency ------------------------------------------------------------------------

def _months(spark, first, last) -> DataFrame:
    return hr.month_ends(spark, first, last).select(F.trunc("month_end", "MM").alias("period"))


def won_acv_by_month(merged: DataFrame) -> DataFrame:
    return reports.closed(merged).groupBy("period").agg(F.sum("total_acv_usd").alias("won_acv"))


def sm_efficiency(spark, tables_dir):
    """Monthly won contract value per dollar of S&M expense."""
    t = Tables(spark, tables_dir)
    won = won_acv_by_month(merged_frame(spark, tables_dir))
    sm = ledger.sm_expense(t.ledger_lines, t.departments).select("period", "sm_expense")
    out = _months(spark, D.REPORT_FIRST_MONTH, D.EFFICIENCY_LAST_MONTH).join(won, "period", "left").join(
        sm, "period", "left")
    out = out.select(
        "period",
        F.coalesce("won_acv", F.lit(0)).cast("decimal(30,6)").alias("won_acv"),
        F.coalesce("sm_expense", F.lit(0)).cast("decimal(29,2)").alias("sm_expense"),
    )
    return out.withColumn("efficiency", F.when(F.col("sm_expense") != 0,
                                               F.col("won_acv").cast("double") / F.col("sm_expense").cast("double")))


def acv_per_sales_head(spark, tables_dir):
    """Monthly won contract value per active quota-carrying employee."""
    t = Tables(spark, tables_dir)
    won = won_acv_by_month(merged_frame(spark, tables_dir))
    heads = hr.quota_heads(t.employees, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH)
    out = _months(spark, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH).join(won, "period", "left").join(
        heads, "period", "left")
    out = out.select(
        "period",
        F.coalesce("won_acv", F.lit(0)).cast("decimal(30,6)").alias("won_acv"),
        F.coalesce("quota_heads", F.lit(0)).cast("bigint").alias("quota_heads"),
    )
    return out.withColumn("acv_per_head", F.when(F.col("quota_heads") > 0,
                                                 F.col("won_acv").cast("double") / F.col("quota_heads")))


def arr_sales_efficiency(spark, tables_dir):
    """Quarterly net new ARR per dollar of the previous quarter's S&M expense."""
    t = Tables(spark, tables_dir)
    totals = arr.arr_at(t.arr_balances)
    q_end = totals.select(F.trunc("balance_date", "quarter").alias("quarter_start"), "balance_date", "arr").where(
        F.col("balance_date") == F.last_day(F.add_months(F.col("quarter_start"), 2)))
    prev = q_end.select(F.add_months("quarter_start", 3).alias("quarter_start"), F.col("arr").alias("prev_arr"))
    quarters = q_end.join(prev, "quarter_start")
    sm = ledger.sm_expense(t.ledger_lines, t.departments)
    spend = sm.groupBy(F.add_months(F.trunc("period", "quarter"), 3).alias("quarter_start")).agg(
        F.sum("sm_expense").alias("prior_sm_expense"))
    out = quarters.join(spend, "quarter_start", "left")
    out = out.select(
        "quarter_start",
        (F.col("arr") - F.col("prev_arr")).cast("decimal(29,2)").alias("net_new_arr"),
        F.coalesce("prior_sm_expense", F.lit(0)).cast("decimal(30,2)").alias("prior_sm_expense"),
    )
    return out.withColumn("efficiency", F.when(F.col("prior_sm_expense") != 0,
                                               F.col("net_new_arr").cast("double")
                                               / F.col("prior_sm_expense").cast("double")))


# ---------------------------------------------------------------------------
# DuckDB statements of what some of the jobs above return; tests compare the jobs with them.
# ---------------------------------------------------------------------------

_CUSTOMER_ARR = """
  cd AS (SELECT ucid, balance_date, greatest(sum(arr), 0) AS c FROM arr_balances GROUP BY ALL),
  dates AS (SELECT DISTINCT balance_date FROM arr_balances)"""

ARR_BRIDGE_SQL = f"""
WITH {_CUSTOMER_ARR},
  pairs AS (SELECT balance_date AS d, lag(balance_date) OVER (ORDER BY balance_date) AS p FROM dates),
  keys AS (SELECT pairs.d, cd.ucid FROM pairs JOIN cd ON cd.balance_date IN (pairs.d, pairs.p) WHERE pairs.p IS NOT NULL
           GROUP BY ALL),
  v AS (SELECT k.d, k.ucid, coalesce(cur.c, 0) AS cur, coalesce(pr.c, 0) AS prior
        FROM keys k JOIN pairs USING (d)
        LEFT JOIN cd cur ON cur.ucid = k.ucid AND cur.balance_date = k.d
        LEFT JOIN cd pr ON pr.ucid = k.ucid AND pr.balance_date = pairs.p)
SELECT d AS balance_date,
  CAST(sum(prior) AS DECIMAL(28,2)) AS opening_arr,
  CAST(coalesce(sum(cur) FILTER (WHERE prior = 0 AND cur > 0), 0) AS DECIMAL(28,2)) AS new_arr,
  CAST(coalesce(sum(cur - prior) FILTER (WHERE prior > 0 AND cur > prior), 0) AS DECIMAL(28,2)) AS expansion_arr,
  CAST(coalesce(sum(prior - cur) FILTER (WHERE cur > 0 AND cur < prior), 0) AS DECIMAL(28,2)) AS contraction_arr,
  CAST(coalesce(sum(prior) FILTER (WHERE prior > 0 AND cur = 0), 0) AS DECIMAL(28,2)) AS churned_arr,
  CAST(sum(cur) AS DECIMAL(28,2)) AS closing_arr
FROM v GROUP BY d"""

NET_REVENUE_RETENTION_SQL = f"""
WITH {_CUSTOMER_ARR},
  pairs AS (SELECT a.balance_date AS d, b.balance_date AS p FROM dates a
            JOIN dates b ON b.balance_date = last_day(a.balance_date - INTERVAL 12 MONTH)),
  v AS (SELECT pairs.d, pr.ucid, pr.c AS prior, coalesce(cur.c, 0) AS cur FROM pairs
        JOIN cd pr ON pr.balance_date = pairs.p AND pr.c > 0
        LEFT JOIN cd cur ON cur.ucid = pr.ucid AND cur.balance_date = pairs.d)
SELECT d AS balance_date, count(*) AS cohort_customers,
  CAST(sum(prior) AS DECIMAL(28,2)) AS prior_arr, CAST(sum(cur) AS DECIMAL(28,2)) AS current_arr,
  CAST(sum(cur) AS DOUBLE) / CAST(sum(prior) AS DOUBLE) AS nrr,
  CAST(sum(least(cur, prior)) AS DOUBLE) / CAST(sum(prior) AS DOUBLE) AS grr
FROM v GROUP BY d"""

ARR_SUMMARY_SQL = f"""
WITH {_CUSTOMER_ARR},
  t AS (SELECT balance_date, CAST(sum(arr) AS DECIMAL(28,2)) AS total_arr FROM arr_balances GROUP BY ALL),
  p AS (SELECT balance_date, count(*) FILTER (WHERE c > 0) AS customers FROM cd GROUP BY ALL)
SELECT balance_date, total_arr, customers,
  CAST(total_arr - lag(total_arr) OVER (ORDER BY balance_date) AS DECIMAL(29,2)) AS arr_change
FROM t JOIN p USING (balance_date)"""

ACTIVE_HEADCOUNT_SQL = """
WITH m AS (SELECT last_day(CAST(x AS DATE)) AS month_end
           FROM generate_series(DATE '2023-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(x))
SELECT m.month_end, count(DISTINCT e.employee_id) AS headcount
FROM m LEFT JOIN employees e ON e.hire_date IS NOT NULL AND e.hire_date <= m.month_end
  AND (e.termination_date IS NULL OR e.termination_date > m.month_end)
GROUP BY m.month_end"""

DEPARTMENT_ROLLUP_SQL = """
WITH RECURSIVE nodes AS (
  SELECT d.department_id, d.function_group,
         CASE WHEN p.department_id IS NOT NULL THEN d.parent_id END AS parent
  FROM departments d LEFT JOIN departments p ON p.department_id = d.parent_id),
walk AS (
  SELECT department_id, department_id AS anc, 0 AS steps FROM nodes
  UNION ALL
  SELECT w.department_id, n.parent, w.steps + 1 FROM walk w JOIN nodes n ON n.department_id = w.anc
  WHERE n.parent IS NOT NULL),
named AS (SELECT w.*, n.function_group AS g FROM walk w JOIN nodes n ON n.department_id = w.anc)
SELECT department_id, arg_max(anc, steps) AS root_id, CAST(max(steps) AS INTEGER) AS depth,
       arg_min(g, steps) FILTER (WHERE g IS NOT NULL) AS effective_function_group
FROM named GROUP BY department_id"""

SM_EXPENSE_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT d.department_id, d.function_group,
         CASE WHEN p.department_id IS NOT NULL THEN d.parent_id END AS parent
  FROM departments d LEFT JOIN departments p ON p.department_id = d.parent_id),
walk AS (
  SELECT department_id, department_id AS anc, 0 AS steps FROM nodes
  UNION ALL
  SELECT w.department_id, n.parent, w.steps + 1 FROM walk w JOIN nodes n ON n.department_id = w.anc
  WHERE n.parent IS NOT NULL),
fg AS (SELECT w.department_id, arg_min(n.function_group, w.steps) FILTER (WHERE n.function_group IS NOT NULL) AS g
       FROM walk w JOIN nodes n ON n.department_id = w.anc GROUP BY w.department_id),
lines AS (SELECT DISTINCT ON (line_id) * FROM ledger_lines WHERE is_posting = true)
SELECT l.posting_period AS period,
  CAST(coalesce(sum(l.amount) FILTER (WHERE fg.g = 'Sales'), 0) AS DECIMAL(28,2)) AS sales_expense,
  CAST(coalesce(sum(l.amount) FILTER (WHERE fg.g = 'Marketing'), 0) AS DECIMAL(28,2)) AS marketing_expense,
  CAST(coalesce(sum(l.amount) FILTER (WHERE fg.g IN ('Sales', 'Marketing')), 0) AS DECIMAL(29,2)) AS sm_expense
FROM lines l LEFT JOIN fg ON fg.department_id = l.department_id
GROUP BY l.posting_period"""

LATE_LEDGER_POSTINGS_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM ledger_lines WHERE is_posting = true)
SELECT posting_period AS period,
  count(*) FILTER (WHERE posting_period > date_trunc('month', posting_date)) AS late_lines,
  CAST(sum(amount) FILTER (WHERE posting_period > date_trunc('month', posting_date)) AS DECIMAL(28,2)) AS late_amount,
  count(*) FILTER (WHERE posting_period > date_trunc('month', posting_date)) / count(*) AS late_share
FROM lines GROUP BY posting_period HAVING late_lines > 0"""

ARR_BY_GEO_PRODUCT_SQL = """
SELECT balance_date, geo, product_family, CAST(sum(arr) AS DECIMAL(28,2)) AS arr, count(DISTINCT ucid) AS customers
FROM arr_balances GROUP BY ALL"""

LATEST_ARR_SNAPSHOT_SQL = """
SELECT * FROM arr_balances
WHERE balance_date = (SELECT max(balance_date) FROM arr_balances WHERE balance_date <= DATE '2026-06-15')"""

LEDGER_DUPLICATE_LINES_SQL = """
SELECT line_id, count(*) AS copies,
  count(DISTINCT {'a': transaction_id, 'b': line_no, 'c': posting_date, 'd': posting_period, 'e': department_id,
                  'f': gl_account, 'g': amount, 'h': memo, 'i': is_posting, 'j': created_at}) = 1 AS identical
FROM ledger_lines GROUP BY line_id HAVING count(*) > 1"""

TOP_CUSTOMERS_BY_ARR_SQL = """
WITH d AS (SELECT max(balance_date) AS d FROM arr_balances WHERE balance_date <= DATE '2026-06-15'),
a AS (SELECT ucid, CAST(sum(arr) AS DECIMAL(28,2)) AS arr FROM arr_balances, d WHERE balance_date = d.d GROUP BY ucid)
SELECT CAST(row_number() OVER (ORDER BY arr DESC, ucid ASC) AS INTEGER) AS rank, ucid, arr
FROM a ORDER BY arr DESC, ucid ASC LIMIT 25"""

CUSTOMER_RETENTION_DETAIL_SQL = f"""
WITH {_CUSTOMER_ARR},
  pairs AS (SELECT a.balance_date AS d, b.balance_date AS p FROM dates a
            JOIN dates b ON b.balance_date = last_day(a.balance_date - INTERVAL 12 MONTH))
SELECT pairs.d AS balance_date, pr.ucid, CAST(pr.c AS DECIMAL(28,2)) AS prior_arr,
  CAST(coalesce(cur.c, 0) AS DECIMAL(28,2)) AS current_arr,
  CAST(least(pr.c, coalesce(cur.c, 0)) AS DECIMAL(28,2)) AS retained_arr
FROM pairs JOIN cd pr ON pr.balance_date = pairs.p AND pr.c > 0
LEFT JOIN cd cur ON cur.ucid = pr.ucid AND cur.balance_date = pairs.d"""

LOGO_COUNTS_SQL = f"""
WITH {_CUSTOMER_ARR},
  pairs AS (SELECT balance_date AS d, lag(balance_date) OVER (ORDER BY balance_date) AS p FROM dates),
  paying AS (SELECT balance_date, count(*) FILTER (WHERE c > 0) AS customers FROM cd GROUP BY ALL),
  keys AS (SELECT DISTINCT pairs.d, cd.ucid, pairs.p FROM pairs JOIN cd ON cd.balance_date IN (pairs.d, pairs.p)
           WHERE pairs.p IS NOT NULL),
  v AS (SELECT k.d, coalesce(cur.c, 0) AS cur, coalesce(pr.c, 0) AS prior FROM keys k
        LEFT JOIN cd cur ON cur.ucid = k.ucid AND cur.balance_date = k.d
        LEFT JOIN cd pr ON pr.ucid = k.ucid AND pr.balance_date = k.p),
  moves AS (SELECT d, count(*) FILTER (WHERE prior = 0 AND cur > 0) AS new_logos,
                   count(*) FILTER (WHERE prior > 0 AND cur = 0) AS churned_logos FROM v GROUP BY d)
SELECT paying.balance_date, paying.customers, moves.new_logos, moves.churned_logos
FROM paying LEFT JOIN moves ON moves.d = paying.balance_date"""

HEADCOUNT_BY_UNIT_MONTH_SQL = """
WITH m AS (SELECT last_day(CAST(x AS DATE)) AS month_end
           FROM generate_series(DATE '2023-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(x))
SELECT m.month_end, lower(trim(e.sales_unit)) AS unit, count(DISTINCT e.employee_id) AS headcount
FROM m JOIN employees e ON e.hire_date IS NOT NULL AND e.hire_date <= m.month_end
  AND (e.termination_date IS NULL OR e.termination_date > m.month_end)
GROUP BY ALL"""

ATTRITION_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(x AS DATE) AS period FROM generate_series(DATE '2023-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(x)),
active AS (SELECT m.period,
  (SELECT count(DISTINCT employee_id) FROM employees e WHERE e.hire_date IS NOT NULL
     AND e.hire_date <= m.period - INTERVAL 1 DAY
     AND (e.termination_date IS NULL OR e.termination_date > m.period - INTERVAL 1 DAY)) AS opening,
  (SELECT count(DISTINCT employee_id) FROM employees e WHERE e.hire_date IS NOT NULL
     AND e.hire_date <= last_day(m.period)
     AND (e.termination_date IS NULL OR e.termination_date > last_day(m.period))) AS closing,
  (SELECT count(DISTINCT employee_id) FROM employees e WHERE e.hire_date IS NOT NULL
     AND e.termination_date >= e.hire_date AND date_trunc('month', e.termination_date) = m.period) AS leavers
  FROM m)
SELECT period, leavers, opening, closing,
  CASE WHEN opening + closing > 0 THEN leavers / ((opening + closing) / 2.0) END AS attrition_rate
FROM active"""

EMPLOYEE_DATA_ISSUES_SQL = """
SELECT employee_id, hire_date, issue FROM (
  SELECT employee_id, hire_date, 'missing_hire_date' AS issue FROM employees WHERE hire_date IS NULL
  UNION ALL SELECT employee_id, hire_date, 'termination_before_hire' FROM employees
    WHERE termination_date < hire_date
  UNION ALL SELECT employee_id, hire_date, 'future_hire' FROM employees WHERE hire_date > DATE '2026-06-15'
  UNION ALL SELECT employee_id, hire_date, 'missing_department' FROM employees WHERE department_id IS NULL
  UNION ALL SELECT e.employee_id, e.hire_date, 'unknown_department' FROM employees e
    WHERE e.department_id IS NOT NULL AND e.department_id NOT IN (SELECT department_id FROM departments))"""

DEPARTMENT_EXPENSE_ROLLUP_SQL = """
WITH RECURSIVE nodes AS (
  SELECT d.department_id, CASE WHEN p.department_id IS NOT NULL THEN d.parent_id END AS parent
  FROM departments d LEFT JOIN departments p ON p.department_id = d.parent_id),
walk AS (
  SELECT department_id, department_id AS anc FROM nodes
  UNION ALL
  SELECT w.department_id, n.parent FROM walk w JOIN nodes n ON n.department_id = w.anc WHERE n.parent IS NOT NULL),
lines AS (SELECT DISTINCT ON (line_id) * FROM ledger_lines WHERE is_posting = true
          AND department_id IN (SELECT department_id FROM departments)),
own AS (SELECT posting_period, department_id, sum(amount) AS own FROM lines GROUP BY ALL),
rolled AS (SELECT own.posting_period, walk.anc AS department_id, sum(own.own) AS rollup_amount
           FROM own JOIN walk ON walk.department_id = own.department_id GROUP BY ALL)
SELECT r.posting_period AS period, r.department_id, CAST(coalesce(o.own, 0) AS DECIMAL(28,2)) AS own_amount,
  CAST(r.rollup_amount AS DECIMAL(28,2)) AS rollup_amount
FROM rolled r LEFT JOIN own o ON o.posting_period = r.posting_period AND o.department_id = r.department_id"""

ARR_COHORT_RETENTION_SQL = f"""
WITH {_CUSTOMER_ARR},
  cohort AS (SELECT ucid, min(balance_date) AS cohort_date FROM cd WHERE c > 0 GROUP BY ucid),
  sizes AS (SELECT cohort_date, count(*) AS cohort_customers FROM cohort GROUP BY ALL),
  grid AS (SELECT s.cohort_date, s.cohort_customers, d.balance_date FROM sizes s JOIN dates d
           ON d.balance_date >= s.cohort_date),
  curves AS (SELECT co.cohort_date, cd.balance_date, count(*) FILTER (WHERE cd.c > 0) AS active, sum(cd.c) AS arr
             FROM cohort co JOIN cd ON cd.ucid = co.ucid AND cd.balance_date >= co.cohort_date GROUP BY ALL)
SELECT g.cohort_date, g.balance_date, CAST(datediff('month', g.cohort_date, g.balance_date) AS INTEGER) AS months_since,
  g.cohort_customers, coalesce(c.active, 0) AS active_customers, CAST(coalesce(c.arr, 0) AS DECIMAL(28,2)) AS arr
FROM grid g LEFT JOIN curves c ON c.cohort_date = g.cohort_date AND c.balance_date = g.balance_date"""


def sm_headcount(spark, tables_dir):
    """Active Sales and Marketing employees per month end, by inherited function group."""
    t = Tables(spark, tables_dir)
    groups = ledger.department_rollup(ledger.department_closure(t.departments)).select(
        "department_id", "effective_function_group")
    return hr.headcount_by_function(t.employees, groups, D.REPORT_FIRST_MONTH, D.REPORT_LAST_MONTH)
