"""Headcount from HR employment records.

An employment row is active at date ``d`` when it has a hire date on or before ``d``
and no termination date, or one after ``d``. Rather than joining every row to every
month end (a range join), each row is expanded to exactly the month ends it is active
on within the report window — at most one row per reported month — and counts are
plain aggregations of that. Rehired people have several rows but count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.cells import strip_unicode


def _lit(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def month_ends(spark: SparkSession, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row per month end from ``first_month``'s to ``last_month``'s."""
    months = F.sequence(_lit(first_month), _lit(last_month), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("m")).select(F.last_day("m").alias("month_end"))


def active_month_ends(employees: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """``(month_end, <employee columns>)`` for each month end in the window a row is active on."""
    window_start, window_end = F.last_day(_lit(first_month)), F.last_day(_lit(last_month))
    start = F.greatest(F.last_day("hire_date"), window_start)
    last_active = F.last_day(F.add_months("termination_date", -1))
    end = F.least(F.coalesce(last_active, window_end), window_end)
    rows = employees.where(F.col("hire_date").isNotNull()).withColumns({"_s": start, "_e": end})
    rows = rows.where(F.col("_s") <= F.col("_e"))
    n = F.months_between("_e", "_s").cast("int")
    expanded = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), n)))
    return expanded.withColumn("month_end", F.last_day(F.add_months("_s", F.col("_k")))).drop("_s", "_e", "_k")


def active_headcount(spark: SparkSession, employees: DataFrame, first_month: dt.date,
                     last_month: dt.date) -> DataFrame:
    """Distinct active employees at each month end of the window, zero months included."""
    active = active_month_ends(employees.select("employee_id", "hire_date", "termination_date"),
                               first_month, last_month)
    counts = active.groupBy("month_end").agg(F.count_distinct("employee_id").alias("headcount"))
    out = month_ends(spark, first_month, last_month).join(counts, "month_end", "left")
    return out.select("month_end", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"))


def unit_key(unit: Column) -> Column:
    """Sales unit spellings that differ only in case or outer spaces are one unit."""
    return F.lower(strip_unicode(unit))


def headcount_by_unit(employees: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Distinct active employees per sales unit and month end (non-zero pairs only)."""
    rows = employees.select("employee_id", "hire_date", "termination_date", unit_key(F.col("sales_unit")).alias("unit"))
    active = active_month_ends(rows, first_month, last_month)
    return active.groupBy("month_end", "unit").agg(F.count_distinct("employee_id").alias("headcount"))


def quota_heads(employees: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """``(period, quota_heads)``: distinct active quota-carrying employees at each month end."""
    rows = employees.where(F.col("is_quota_carrying") == F.lit(True)).select(
        "employee_id", "hire_date", "termination_date")
    active = active_month_ends(rows, first_month, last_month)
    return active.groupBy(F.trunc("month_end", "MM").alias("period")).agg(
        F.count_distinct("employee_id").alias("quota_heads"))


def attrition_by_month(spark: SparkSession, employees: DataFrame, first_month: dt.date,
                       last_month: dt.date) -> DataFrame:
    """Leavers per month and attrition against the average of opening and closing headcount."""
    prior_month = (dt.date(first_month.year - 1, 12, 1) if first_month.month == 1
                   else dt.date(first_month.year, first_month.month - 1, 1))
    counts = active_headcount(spark, employees, prior_month, last_month)
    closing = counts.select(F.trunc("month_end", "MM").alias("period"), F.col("headcount").alias("closing"))
    opening = counts.select(F.trunc(F.date_add("month_end", 1), "MM").alias("period"),
                            F.col("headcount").alias("opening"))
    leavers = (
        employees.where(F.col("hire_date").isNotNull() & F.col("termination_date").isNotNull()
                        & (F.col("termination_date") >= F.col("hire_date")))
        .groupBy(F.trunc("termination_date", "MM").alias("period"))
        .agg(F.count_distinct("employee_id").alias("leavers"))
    )
    months = month_ends(spark, first_month, last_month).select(F.trunc("month_end", "MM").alias("period"))
    out = months.join(opening, "period", "left").join(closing, "period", "left").join(leavers, "period", "left")
    return out.select(
        "period",
        F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"),
        F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening"),
        F.coalesce("closing", F.lit(0)).cast("bigint").alias("closing"),
    ).withColumn("attrition_rate", F.when((F.col("opening") + F.col("closing")) > 0,
                                          F.col("leavers") / ((F.col("opening") + F.col("closing")) / F.lit(2.0))))


def employee_data_issues(employees: DataFrame, departments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per employment row and each data issue that makes headcount unreliable."""
    
    known = departments.select(F.col("department_id").alias("_dept"), F.lit(True).alias("_known"))
    rows = employees.join(known, F.col("department_id") == F.col("_dept"), "left")
    issues = F.array(
        F.when(F.col("hire_date").isNull(), F.lit("missing_hire_date")),
        F.when(F.col("termination_date") < F.col("hire_date"), F.lit("termination_before_hire")),
        F.when(F.col("hire_date") > _lit(as_of), F.lit("future_hire")),
        F.when(F.col("department_id").isNull(), F.lit("missing_department")),
        F.when(F.col("department_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_department")),
    )
    return rows.select("employee_id", "hire_date", F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())


def headcount_by_function(employees: DataFrame, department_groups: DataFrame, first_month: dt.date,
                          last_month: dt.date, groups: tuple[str, ...] = ("Sales", "Marketing")) -> DataFrame:
    """Active employees per month end in departments whose inherited function group is in ``groups``.

    ``department_groups`` is ``(department_id, effective_function_group)``, one row per
    department (small, broadcast after a size check). Employees with no or an unknown
    department count in no group. Month ends with no such employee give no row.
    """
    
    groups_df = department_groups.where(F.col("effective_function_group").isin(list(groups)))
    rows = employees.select("employee_id", "hire_date", "termination_date", "department_id").join(
        groups_df, "department_id")
    active = active_month_ends(rows, first_month, last_month)
    return active.groupBy("month_end", F.col("effective_function_group").alias("function_group")).agg(
        F.count_distinct("employee_id").alias("headcount"))
