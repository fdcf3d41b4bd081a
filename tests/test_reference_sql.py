"""Jobs against independently written DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from closebook.plans import check_jobs, flash_jobs, live_jobs, metrics_jobs
from tests.helpers import assert_matches_sql, duck

CASES = [
    ("live_bookings", live_jobs.live_bookings, live_jobs.LIVE_BOOKINGS_OPEN_MONTH_SQL),
    ("live_bookings_history", live_jobs.live_bookings_history, live_jobs.LIVE_BOOKINGS_HISTORY_SQL),
    ("first_period_values", live_jobs.first_period_values, live_jobs.FIRST_PERIOD_VALUES_SQL),
    ("fx_conversion", live_jobs.fx_conversion, live_jobs.FX_CONVERSION_SQL),
    ("orphan_deals", check_jobs.orphan_deals, live_jobs.ORPHAN_DEALS_SQL),
    ("arr_bridge", metrics_jobs.arr_bridge, metrics_jobs.ARR_BRIDGE_SQL),
    ("net_revenue_retention", metrics_jobs.net_revenue_retention, metrics_jobs.NET_REVENUE_RETENTION_SQL),
    ("arr_summary", metrics_jobs.arr_summary, metrics_jobs.ARR_SUMMARY_SQL),
    ("active_headcount", metrics_jobs.active_headcount, metrics_jobs.ACTIVE_HEADCOUNT_SQL),
    ("department_rollup", metrics_jobs.department_rollup, metrics_jobs.DEPARTMENT_ROLLUP_SQL),
    ("sm_expense", metrics_jobs.sm_expense, metrics_jobs.SM_EXPENSE_SQL),
    ("late_ledger_postings", metrics_jobs.late_ledger_postings, metrics_jobs.LATE_LEDGER_POSTINGS_SQL),
    ("arr_by_geo_product", metrics_jobs.arr_by_geo_product, metrics_jobs.ARR_BY_GEO_PRODUCT_SQL),
    ("latest_arr_snapshot", metrics_jobs.latest_arr_snapshot, metrics_jobs.LATEST_ARR_SNAPSHOT_SQL),
    ("ledger_duplicate_lines", metrics_jobs.ledger_duplicate_lines, metrics_jobs.LEDGER_DUPLICATE_LINES_SQL),
    ("top_customers_by_arr", metrics_jobs.top_customers_by_arr, metrics_jobs.TOP_CUSTOMERS_BY_ARR_SQL),
    ("duplicate_uoid_report", check_jobs.duplicate_uoid_report, check_jobs.DUPLICATE_UOID_REPORT_SQL),
    ("shared_customer_keys", check_jobs.shared_customer_keys, check_jobs.SHARED_CUSTOMER_KEYS_SQL),
    ("period_value_duplicates", check_jobs.period_value_duplicates, check_jobs.PERIOD_VALUE_DUPLICATES_SQL),
    ("fx_issues", check_jobs.fx_issues, check_jobs.FX_ISSUES_SQL),
    ("nacv_product_gap", check_jobs.nacv_product_gap, check_jobs.NACV_PRODUCT_GAP_SQL),
    ("customer_retention_detail", metrics_jobs.customer_retention_detail, metrics_jobs.CUSTOMER_RETENTION_DETAIL_SQL),
    ("logo_counts", metrics_jobs.logo_counts, metrics_jobs.LOGO_COUNTS_SQL),
    ("headcount_by_unit_month", metrics_jobs.headcount_by_unit_month, metrics_jobs.HEADCOUNT_BY_UNIT_MONTH_SQL),
    ("attrition_by_month", metrics_jobs.attrition_by_month, metrics_jobs.ATTRITION_BY_MONTH_SQL),
    ("employee_data_issues", metrics_jobs.employee_data_issues, metrics_jobs.EMPLOYEE_DATA_ISSUES_SQL),
    ("deal_classification", live_jobs.deal_classification, live_jobs.DEAL_CLASSIFICATION_SQL),
    ("live_horizon", check_jobs.live_horizon, check_jobs.LIVE_HORIZON_SQL),
    ("bookings_by_currency", check_jobs.bookings_by_currency, check_jobs.BOOKINGS_BY_CURRENCY_SQL),
    ("live_geo_summary", live_jobs.live_geo_summary, check_jobs.LIVE_GEO_SUMMARY_SQL),
    ("finance_overrides_apply", check_jobs.finance_overrides_apply, check_jobs.FINANCE_OVERRIDES_APPLY_SQL),
    ("department_expense_rollup", metrics_jobs.department_expense_rollup,
     metrics_jobs.DEPARTMENT_EXPENSE_ROLLUP_SQL),
    ("arr_cohort_retention", metrics_jobs.arr_cohort_retention, metrics_jobs.ARR_COHORT_RETENTION_SQL),
    ("fx_rate_sensitivity", check_jobs.fx_rate_sensitivity, check_jobs.FX_RATE_SENSITIVITY_SQL),
    ("flash_header_binding", flash_jobs.flash_header_binding, flash_jobs.FLASH_HEADER_BINDING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, name, job, sql):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), sql)
