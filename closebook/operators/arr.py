"""ARR snapshot metrics: totals, momentum bridge, logos, retention and cohorts.

ARR balances are month-end snapshots produced upstream; nothing here recomputes ARR.
Customer ARR ``c(d)`` is the sum of a customer's rows at snapshot ``d`` floored at 0
(absent means 0). Comparisons between two snapshots never use a full outer join: each
customer-snapshot row is emitted once as the *current* side of its own snapshot and
once as the *prior* side of the snapshot that compares against it, and one partial
aggregation on ``(ucid, snapshot)`` lines the two sides up. The list of snapshot
dates is tiny (one per month) and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARR_TYPE = "decimal(28,2)"


def customer_arr(balances: DataFrame) -> DataFrame:
    """``(ucid, balance_date, c)``: summed ARR per customer and snapshot, floored at 0."""
    return balances.groupBy("ucid", "balance_date").agg(
        F.greatest(F.sum("arr"), F.lit(0)).cast(ARR_TYPE).alias("c"))


def snapshot_dates(balances: DataFrame) -> DataFrame:
    """Distinct snapshot dates with the previous one (null for the earliest)."""
    dates = balances.select("balance_date").distinct()
    return dates.withColumn("prev_date", F.lag("balance_date").over(Window.orderBy("balance_date")))


def _year_ago(d: Column) -> Column:
    return F.last_day(F.add_months(d, -12))


def compare_pairs(balances: DataFrame, mode: str) -> DataFrame:
    """``(balance_date, prior_date)`` pairs: the previous snapshot, or the one a year earlier."""
    dates = snapshot_dates(balances)
    if mode == "previous":
        return dates.where(F.col("prev_date").isNotNull()).select(
            "balance_date", F.col("prev_date").alias("prior_date"))
    prior = dates.select(F.col("balance_date").alias("prior_date"))
    wanted = dates.select("balance_date", _year_ago(F.col("balance_date")).alias("prior_date"))
    return wanted.join(prior, "prior_date", "left_semi").select("balance_date", "prior_date")


def aligned(balances: DataFrame, mode: str) -> DataFrame:
    """``(balance_date, ucid, cur, prior)`` for every customer on either side of each pair."""
    cd = customer_arr(balances)
    pairs = F.broadcast(compare_pairs(balances, mode))
    cur = cd.join(pairs, "balance_date").select(
        "balance_date", "ucid", F.col("c").alias("cur"), F.lit(0).cast(ARR_TYPE).alias("prior"))
    prior = cd.withColumnRenamed("balance_date", "prior_date").join(pairs, "prior_date").select(
        "balance_date", "ucid", F.lit(0).cast(ARR_TYPE).alias("cur"), F.col("c").alias("prior"))
    return cur.unionByName(prior).groupBy("balance_date", "ucid").agg(
        F.sum("cur").cast(ARR_TYPE).alias("cur"), F.sum("prior").cast(ARR_TYPE).alias("prior"))


def _sum_if(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(ARR_TYPE)


def arr_bridge(balances: DataFrame) -> DataFrame:
    """Opening, new, expansion, contraction, churned and closing ARR per snapshot."""
    a = aligned(balances, "previous")
    cur, prior = F.col("cur"), F.col("prior")
    return a.groupBy("balance_date").agg(
        F.sum(prior).cast(ARR_TYPE).alias("opening_arr"),
        _sum_if((prior == 0) & (cur > 0), cur).alias("new_arr"),
        _sum_if((prior > 0) & (cur > prior), cur - prior).alias("expansion_arr"),
        _sum_if((cur > 0) & (cur < prior), prior - cur).alias("contraction_arr"),
        _sum_if((prior > 0) & (cur == 0), prior).alias("churned_arr"),
        F.sum(cur).cast(ARR_TYPE).alias("closing_arr"),
    )


def arr_summary(balances: DataFrame) -> DataFrame:
    """Total ARR, paying customers and change from the previous snapshot, per snapshot."""
    totals = balances.groupBy("balance_date").agg(F.sum("arr").cast(ARR_TYPE).alias("total_arr"))
    paying = customer_arr(balances).groupBy("balance_date").agg(F.count_if(F.col("c") > 0).alias("customers"))
    out = totals.join(paying, "balance_date")
    change = F.col("total_arr") - F.lag("total_arr").over(Window.orderBy("balance_date"))
    return out.withColumn("arr_change", change.cast("decimal(29,2)"))


def logo_counts(balances: DataFrame) -> DataFrame:
    """Paying customers per snapshot, and customers gained and lost since the previous one."""
    paying = customer_arr(balances).groupBy("balance_date").agg(F.count_if(F.col("c") > 0).alias("customers"))
    a = aligned(balances, "previous")
    moves = a.groupBy("balance_date").agg(
        F.count_if((F.col("prior") == 0) & (F.col("cur") > 0)).alias("new_logos"),
        F.count_if((F.col("prior") > 0) & (F.col("cur") == 0)).alias("churned_logos"),
    )
    return paying.join(moves, "balance_date", "left")


def customer_retention_detail(balances: DataFrame) -> DataFrame:
    """Per snapshot with a year-earlier snapshot: each customer paying then, now and retained."""
    a = aligned(balances, "year").where(F.col("prior") > 0)
    return a.select("balance_date", "ucid", F.col("prior").alias("prior_arr"),
                    F.col("cur").alias("current_arr"),
                    F.least("cur", "prior").cast(ARR_TYPE).alias("retained_arr"))


def net_revenue_retention(balances: DataFrame) -> DataFrame:
    """Rolling twelve-month GRR and NRR of the customers paying a year earlier."""
    d = customer_retention_detail(balances)
    agg = d.groupBy("balance_date").agg(
        F.count(F.lit(1)).alias("cohort_customers"),
        F.sum("prior_arr").cast(ARR_TYPE).alias("prior_arr"),
        F.sum("current_arr").cast(ARR_TYPE).alias("current_arr"),
        F.sum("retained_arr").alias("retained"),
    )
    return agg.select(
        "balance_date", "cohort_customers", "prior_arr", "current_arr",
        F.try_divide(F.col("current_arr").cast("double"), F.col("prior_arr").cast("double")).alias("nrr"),
        F.try_divide(F.col("retained").cast("double"), F.col("prior_arr").cast("double")).alias("grr"),
    )


def arr_by_geo_product(balances: DataFrame) -> DataFrame:
    """ARR and distinct customers per snapshot, geo and product family (repeats counted)."""
    return balances.groupBy("balance_date", "geo", "product_family").agg(
        F.sum("arr").cast(ARR_TYPE).alias("arr"), F.count_distinct("ucid").alias("customers"))


def arr_cohort_retention(balances: DataFrame) -> DataFrame:
    """Retention curves of cohorts formed by the first snapshot with positive ARR."""
    cd = customer_arr(balances)
    cohort_of = cd.where(F.col("c") > 0).groupBy("ucid").agg(F.min("balance_date").alias("cohort_date"))
    sizes = cohort_of.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_customers"))
    member_rows = cd.join(cohort_of, "ucid").where(F.col("balance_date") >= F.col("cohort_date"))
    curves = member_rows.groupBy("cohort_date", "balance_date").agg(
        F.count_if(F.col("c") > 0).alias("active_customers"), F.sum("c").cast(ARR_TYPE).alias("arr"))
    # Every (cohort, later snapshot) pair, members with no rows included. There is one date
    # per snapshot, so the list stays short.
    dates = [r.balance_date for r in balances.select("balance_date").distinct().collect()]
    snapshots = F.array(*map(F.lit, dates)).cast("array<date>")
    grid = sizes.select("cohort_date", "cohort_customers", F.explode(
        F.filter(snapshots, lambda d: d >= F.col("cohort_date"))).alias("balance_date"))
    out = grid.join(curves, ["cohort_date", "balance_date"], "left")
    return out.select(
        "cohort_date", "balance_date",
        F.months_between("balance_date", "cohort_date").cast("int").alias("months_since"),
        "cohort_customers",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("arr", F.lit(0)).cast(ARR_TYPE).alias("arr"),
    )


def latest_date(balances: DataFrame, as_of: dt.date) -> dt.date | None:
    """The greatest snapshot date on or before ``as_of`` (one scalar)."""
    return balances.where(F.col("balance_date") <= F.lit(as_of)).agg(F.max("balance_date")).first()[0]


def latest_snapshot(balances: DataFrame, as_of: dt.date) -> DataFrame:
    """Every row of the newest snapshot on or before ``as_of``, unchanged, repeats kept.

    The date becomes a literal filter, so a table partitioned by ``balance_date`` reads
    one partition.
    """
    d = latest_date(balances, as_of)
    if d is None:
        return balances.limit(0)
    return balances.where(F.col("balance_date") == F.lit(d))


def top_customers_by_arr(balances: DataFrame, as_of: dt.date, k: int = 25) -> DataFrame:
    """The ``k`` customers with the largest ARR in the latest snapshot, ranked."""
    from closebook.operators.reports import rank_top

    snap = latest_snapshot(balances, as_of)
    agg = snap.groupBy("ucid").agg(F.sum("arr").cast(ARR_TYPE).alias("arr"))
    return rank_top(agg, k, [F.col("arr").desc(), F.col("ucid").asc()], ["ucid", "arr"])


def arr_at(balances: DataFrame) -> DataFrame:
    """Total customer ARR (floored per customer) per snapshot date."""
    return customer_arr(balances).groupBy("balance_date").agg(F.sum("c").cast(ARR_TYPE).alias("arr"))


def bookings_tieout(bookings: DataFrame, balances: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's net-new bookings of the twelve months before the latest snapshot, against the change in ARR.

    ``ucid, booked_nacv, opening_arr, closing_arr, arr_change, unexplained``. Won bookings and both
    snapshots are lined up in one aggregation. Bookings without a customer form one row, so no booked
    value is lost. Without a snapshot on or before ``as_of`` there are no rows.
    """
    closing = latest_date(balances, as_of)
    last = F.lit(closing).cast("date")
    opening = F.last_day(F.add_months(last, -12))
    nothing = F.lit(0).cast("decimal(18,2)")
    booked = bookings.where(F.col("is_closed_won") & (F.col("eom") > opening) & (F.col("eom") <= last)).select(
        "ucid", F.col("nacv_usd").alias("booked"), nothing.alias("opening"), nothing.alias("closing"))
    held = balances.where(F.col("balance_date").isin(opening, last)).select(
        "ucid", F.lit(0).cast("decimal(20,6)").alias("booked"),
        *[F.when(F.col("balance_date") == day, F.col("arr")).otherwise(nothing).alias(name)
          for name, day in (("opening", opening), ("closing", last))])
    sums = booked.unionByName(held).groupBy("ucid").agg(
        F.coalesce(F.sum("booked"), F.lit(0)).cast("decimal(30,6)").alias("booked_nacv"),
        F.sum("opening").cast(ARR_TYPE).alias("opening_arr"), F.sum("closing").cast(ARR_TYPE).alias("closing_arr"))
    change = F.col("closing_arr") - F.col("opening_arr")
    return sums.select("*", change.cast("decimal(29,2)").alias("arr_change"),
                       (change - F.col("booked_nacv")).cast("decimal(31,6)").alias("unexplained"))
