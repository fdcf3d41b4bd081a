"""Hand-worked cases of the classification, conversion, retention and check rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from closebook.functions import classify, money
from closebook.operators import arr, checks, live, reports


def test_segment_cases(spark):
    rows = [(0, 5, "CPI"), (None, 5, "CPI"), (5, 5, "CPI"), (10, 5, "Core"), (0, 0, "Core"), (-5, 5, "Core"),
            (-5, -5, "Core")]
    df = spark.createDataFrame([(None if n is None else Decimal(n), Decimal(u)) for n, u, _ in rows],
                               "n decimal(18,2), u decimal(18,2)")
    got = [r[0] for r in df.select(classify.segment(F.col("n"), F.col("u"))).collect()]
    assert got == [s for _, _, s in rows]


def test_channel_and_labels(spark):
    df = spark.createDataFrame(
        [(True, "Partner Referral"), (False, "Partner Referral"), (None, "PARTNER"), (None, None), (False, "Outbound")],
        "r boolean, s string")
    got = [r[0] for r in df.select(classify.fulfillment_channel(F.col("r"), F.col("s"))).collect()]
    assert got == ["Reseller", "Partner", "Partner", "Direct", "Direct"]
    stages = spark.createDataFrame([("closed won ",), (" Closed Won",), ("6 - Closed/Pending",), (None,)], "s string")
    flags = [tuple(r) for r in stages.select(*classify.stage_flags(F.col("s"))).collect()]
    assert flags == [(True, False), (False, False), (False, True), (False, False)]


def test_conversion_rounds_half_up_once(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), Decimal("0.8")), (None, Decimal("0.8")), (Decimal("100"), None), (Decimal("100"), Decimal("0")),
         (Decimal("0.01"), Decimal("2")), (Decimal("-0.01"), Decimal("2")), (Decimal("0.01"), Decimal("2.000001"))],
        "a decimal(18,2), r decimal(12,6)")
    out = df.select(money.to_usd(F.col("a"), money.divisor(F.col("r"))).alias("usd"),
                    money.reported_rate(F.col("r")).alias("fx")).collect()
    assert [r["usd"] for r in out] == [Decimal("125.00"), Decimal("0.00"), Decimal("100.00"), Decimal("100.00"),
                                       Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]
    assert out[2]["fx"] == 1 and out[3]["fx"] == 0


def test_first_period_maxima_are_independent(spark):
    df = spark.createDataFrame([(1, 1, Decimal(100), Decimal(5)), (1, 1, Decimal(80), Decimal(20)),
                                (1, 2, Decimal(999), Decimal(999))],
                               "opp_id long, period_number int, nacv decimal(18,2), uplift decimal(18,2)")
    assert [tuple(r) for r in live.first_period_values(df).collect()] == [(1, Decimal(100), Decimal(20))]




def test_deal_count_counts_repeats(spark):
    rows = [(dt.date(2026, 1, 1), "EMEA", u, True, False, Decimal(1), Decimal(1)) for u in ("U1", "U1", None)]
    df = spark.createDataFrame(rows, "period date, geo string, uoid string, is_closed_won boolean, "
                                     "is_closed_pending boolean, total_acv_usd decimal(20,6), nacv_usd decimal(20,6)")
    assert reports.acv_by_geo(df).first()["deal_count"] == 2


def test_reconcile_tolerance(spark):
    actual = spark.createDataFrame([("a", Decimal("1001.00")), ("b", Decimal("1001.01")), ("c", Decimal("0")),
                                    (None, Decimal("5"))], "k string, v decimal(20,6)")
    control = spark.createDataFrame([("a", Decimal(1000)), ("b", Decimal(1000)), ("c", Decimal(0)), ("d", Decimal(1)),
                                     (None, Decimal("5"))], "k string, v decimal(20,6)")
    got = {r["k"]: r["passed"] for r in checks.reconcile(actual, control, ["k"], "v").collect()}
    assert got == {"a": True, "b": False, "c": True, "d": False, None: True}


def test_retention_laws(spark, small_dir):
    balances = spark.read.parquet(f"{small_dir}/arr_balances.parquet")
    for r in arr.net_revenue_retention(balances).collect():
        assert r["grr"] <= 1 + 1e-12 and r["grr"] <= r["nrr"] + 1e-12
    for r in arr.arr_bridge(balances).collect():
        walk = r["opening_arr"] + r["new_arr"] + r["expansion_arr"] - r["contraction_arr"] - r["churned_arr"]
        assert walk == r["closing_arr"]


def test_sm_headcount_matches_bruteforce(spark, small_dir):
    import calendar

    from closebook.plans import metrics_jobs
    groups = {r["department_id"]: r["effective_function_group"]
              for r in metrics_jobs.department_rollup(spark, small_dir).collect()}
    emps = spark.read.parquet(f"{small_dir}/employees.parquet").collect()
    want = []
    m = dt.date(2023, 1, 1)
    while m <= dt.date(2026, 5, 1):
        end = m.replace(day=calendar.monthrange(m.year, m.month)[1])
        for g in ("Sales", "Marketing"):
            ids = {e["employee_id"] for e in emps if groups.get(e["department_id"]) == g and e["hire_date"] is not None
                   and e["hire_date"] <= end and (e["termination_date"] is None or e["termination_date"] > end)}
            if ids:
                want.append((end, g, len(ids)))
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    assert want
    got = sorted(tuple(r) for r in metrics_jobs.sm_headcount(spark, small_dir).collect())
    assert got == sorted(want)


def test_outer_whitespace_goes_as_in_python_without_a_regular_expression(spark):
    from closebook.functions import cells as C
    odd = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())
    texts = ["", odd, f"{odd}a{odd}b{odd}", "a\u200b ", " 'x\\' ", "\u00e9\n", *(f"{c}a{c}{c}b{c}" for c in odd)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    trimmed = rows.select("t", F.expr(C.strip_sql("t")).alias("sql"), C.strip_unicode(F.col("t")).alias("column"))
    assert [(r.sql, r.column) for r in trimmed.collect()] == [(t.strip(), t.strip()) for t in texts]
    assert "regexp" not in trimmed._jdf.queryExecution().analyzed().toString()
