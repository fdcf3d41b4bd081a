"""Rollups of unified bookings: by geo, product, family, channel, customer and month.

Every rollup aggregates with partial (map-side) aggregation before its one shuffle; the
wide-to-long product report aggregates once per month and then unpivots, so the table
is scanned once rather than once per product. Top-k reports rank within each group
with ``row_number`` under a limit filter, which Spark turns into a map-side group
limit, or take a distributed ``orderBy().limit()`` for a global top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import PRODUCTS, SINGLE_PRODUCTS


def closed(df: DataFrame, won_only: bool = True) -> DataFrame:
    """Won rows, or won and pending rows when ``won_only`` is false."""
    cond = F.col("is_closed_won") if won_only else (F.col("is_closed_won") | F.col("is_closed_pending"))
    return df.where(F.coalesce(cond, F.lit(False)))


def acv_by_geo(df: DataFrame, won_only: bool = True) -> DataFrame:
    """Monthly contract value, NACV and deal-key count by geo; null geo dropped."""
    rows = closed(df, won_only).where(F.col("geo").isNotNull())
    return rows.groupBy("period", "geo").agg(
        F.sum("total_acv_usd").alias("total_acv_usd"),
        F.sum("nacv_usd").alias("nacv_usd"),
        F.count("uoid").alias("deal_count"),
    ).orderBy("period", "geo")


def acv_by_new_existing(df: DataFrame, won_only: bool = True) -> DataFrame:
    """Monthly contract value by geo and customer status; null keys dropped."""
    rows = closed(df, won_only).where(F.col("geo").isNotNull() & F.col("new_vs_existing").isNotNull())
    return rows.groupBy("period", "geo", "new_vs_existing").agg(
        F.sum("total_acv_usd").alias("total_acv_usd"),
    ).orderBy("period", "geo", "new_vs_existing")


def acv_by_product(df: DataFrame, won_only: bool = True, products: tuple[str, ...] = PRODUCTS) -> DataFrame:
    """Per month with rows, one row per product: sales-led, CPI and their total (zeros kept)."""
    sums = []
    for p in products:
        sums += [F.sum(f"{p}_sl").alias(f"{p}_sl"), F.sum(f"{p}_cpi").alias(f"{p}_cpi")]
    monthly = closed(df, won_only).groupBy("period").agg(*sums)
    entries = F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(f"{p}_sl").alias("sales_led"), F.col(f"{p}_cpi").alias("cpi"))
        for p in products
    ])
    long = monthly.select("period", F.inline(entries))
    return long.withColumn("total", F.col("sales_led") + F.col("cpi")).orderBy("period", "product")


def product_totals(by_product: DataFrame) -> DataFrame:
    """Per product over all months; products totalling exactly zero are dropped."""
    out = by_product.groupBy("product").agg(
        F.sum("sales_led").cast("decimal(38,6)").alias("sales_led"),
        F.sum("cpi").cast("decimal(38,6)").alias("cpi"),
        F.sum("total").cast("decimal(38,6)").alias("total"),
    )
    return out.where(F.col("total") != 0).orderBy(F.col("total").desc(), F.col("product"))


def product_amounts(products: tuple[str, ...] = PRODUCTS) -> dict[str, Column]:
    """Per product key, the bookings amount it contributes (sales-led plus CPI)."""
    out = {p: F.col(f"{p}_sl") + F.col(f"{p}_cpi") for p in products}
    out["services"] = F.col(SINGLE_PRODUCTS[0])
    out["support"] = F.col(SINGLE_PRODUCTS[1])
    return out


def acv_by_product_family(df: DataFrame, mapping: DataFrame, won_only: bool = True) -> DataFrame:
    """Monthly contract value by reporting family; unmapped products fall in 'Unmapped'."""
    amounts = product_amounts()
    monthly = closed(df, won_only).groupBy("period").agg(*[F.sum(c).alias(k) for k, c in amounts.items()])
    entries = F.array(*[F.struct(F.lit(k).alias("product_key"), F.col(k).alias("amount")) for k in amounts])
    long = monthly.select("period", F.inline(entries))
    fam = mapping.select("product_key", "product_family")
    joined = long.join(fam, "product_key", "left")
    return joined.groupBy("period", F.coalesce("product_family", F.lit("Unmapped")).alias("product_family")).agg(
        F.sum("amount").cast("decimal(38,6)").alias("amount"),
    )


def acv_by_channel_segment(df: DataFrame, won_only: bool = True) -> DataFrame:
    """Monthly contract value and row count by fulfilment channel and segment (nulls kept)."""
    return closed(df, won_only).groupBy("period", "fulfillment_channel", "segment").agg(
        F.sum("total_acv_usd").alias("total_acv_usd"),
        F.count(F.lit(1)).alias("deals"),
    )


def acv_ytd_by_geo(df: DataFrame, won_only: bool = True) -> DataFrame:
    """Monthly and calendar-year-to-date contract value by geo."""
    monthly = closed(df, won_only).where(F.col("geo").isNotNull()).groupBy("period", "geo").agg(
        F.sum("total_acv_usd").alias("month_acv"),
    )
    ytd = Window.partitionBy("geo", F.year("period")).orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_acv", F.sum("month_acv").over(ytd).cast("decimal(38,6)"))


def top_deals_by_month(df: DataFrame, k: int = 10, won_only: bool = True) -> DataFrame:
    """The ``k`` largest deal rows of each month, ranked 1..k."""
    order = Window.partitionBy("period").orderBy(
        F.col("total_acv_usd").desc_nulls_last(), F.col("opp_id").asc_nulls_last(),
        F.col("ucid").asc_nulls_last(), F.col("geo").asc_nulls_last())
    ranked = closed(df, won_only).select(
        "period", "opp_id", "ucid", "geo", "total_acv_usd", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("period", "rank", "opp_id", "ucid", "geo", "total_acv_usd")


def rank_top(agg: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """Global top-k of an aggregate with ranks 1..k: a distributed take, then ranking k rows."""
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_customers_by_acv(df: DataFrame, first: str, last: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most won contract value in months ``first``..``last``."""
    rows = closed(df).where(F.col("period").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
                            & F.col("ucid").isNotNull())
    agg = rows.groupBy("ucid").agg(F.sum("total_acv_usd").alias("total_acv_usd"), F.count(F.lit(1)).alias("deals"))
    return rank_top(agg, k, [F.col("total_acv_usd").desc(), F.col("ucid").asc()],
                    ["ucid", "total_acv_usd", "deals"])


def new_logos_by_month(df: DataFrame) -> DataFrame:
    """Customers whose first won booking falls in each month, and what they booked then.

    Aggregates to one row per customer and month, then keeps each customer's earliest
    month with ``min`` over a struct — two partial aggregations, no join, so a customer
    with a large share of the deals never becomes one hot task.
    """
    per_month = closed(df).where(F.col("ucid").isNotNull()).groupBy("ucid", "period").agg(
        F.sum("total_acv_usd").alias("acv"))
    first = per_month.groupBy("ucid").agg(F.min(F.struct("period", "acv")).alias("f"))
    return first.groupBy(F.col("f.period").alias("period")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("f.acv").cast("decimal(30,6)").alias("new_customer_acv"),
    )


def approx_distinct_customers(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct won customers per month."""
    rows = closed(df).where(F.col("ucid").isNotNull())
    return rows.groupBy("period").agg(F.approx_count_distinct("ucid", rsd).alias("customers"))


def deal_size_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile positive won deal size per geo."""
    rows = closed(df).where(F.col("geo").isNotNull() & (F.col("total_acv_usd") > 0))
    q = F.percentile_approx(F.col("total_acv_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("geo").agg(F.count(F.lit(1)).alias("deals"), q.alias("q"))
    return agg.select("geo", "deals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
