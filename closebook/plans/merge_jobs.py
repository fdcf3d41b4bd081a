"""Named jobs that choose a source per month and unify bookings, and the rollups over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.operators import periods, reports
from closebook.operators.periods import BookingsStore
from closebook.plans.flash_jobs import loaded_deals
from closebook.plans.live_jobs import live_bookings_history
from closebook.schemas import FLASH_COLUMNS, MERGED_COLUMNS, conform
from closebook.session import new_workspace, spread_for_write
from closebook.sources.tables import Tables


def flash_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal rows of every valid upload, in the flash bookings shape."""
    return loaded_deals(spark, tables_dir).select(*FLASH_COLUMNS)


def merged_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified bookings: locked months from their upload, the rest from live.

    The locks, one row per month, are computed first. The bookings, which are lazy, then read
    the rows of winning uploads only.
    """
    locks = periods.known_locks(periods.period_locks(flash_rows(spark, tables_dir)))
    winners = [row.upload_id for row in locks.select("upload_id").distinct().collect()]
    flash = loaded_deals(spark, tables_dir, uploads=winners).select(*FLASH_COLUMNS)
    live = live_bookings_history(spark, tables_dir, skip_months=locks.select("period"))
    return periods.merge_bookings(flash, live, locks)


def period_lock_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store the lock table (a new whole version) and return it as stored."""
    store = BookingsStore(spark, new_workspace(spark, "locks"))
    store.switch_locks(periods.period_locks(flash_rows(spark, tables_dir)))
    return store.locks()


def merged_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unify bookings and store them partitioned by month; return the stored table."""
    path = f"{new_workspace(spark, 'merged')}/bookings"
    merged = spread_for_write(merged_frame(spark, tables_dir), ["period"])
    merged.write.partitionBy("period").parquet(path)
    return conform(spark.read.parquet(path), MERGED_COLUMNS)


def upload_restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each upload restates, by geo, the months the previous upload also covered."""
    deals = flash_rows(spark, tables_dir)
    totals = deals.groupBy("upload_id", "period", "geo").agg(F.sum("total_acv_usd").alias("total"))
    uploads = deals.select("upload_id").distinct()
    pairs = uploads.select(
        F.col("upload_id").alias("prev_upload_id"),
        F.lead("upload_id").over(Window.orderBy("upload_id")).alias("upload_id"),
    ).where(F.col("upload_id").isNotNull())
    pairs = F.broadcast(pairs)
    covered = deals.select("upload_id", "period").distinct()
    both = (pairs.join(covered, "upload_id")
            .join(covered.withColumnRenamed("upload_id", "prev_upload_id"), ["prev_upload_id", "period"]))
    as_new = totals.join(pairs, "upload_id").select(
        "upload_id", "period", "geo", F.col("total").alias("new"), F.lit(None).cast("decimal(30,6)").alias("prev"))
    as_prev = totals.withColumnRenamed("upload_id", "prev_upload_id").join(pairs, "prev_upload_id").select(
        "upload_id", "period", "geo", F.lit(None).cast("decimal(30,6)").alias("new"), F.col("total").alias("prev"))
    sides = as_new.unionByName(as_prev).join(both.select("upload_id", "prev_upload_id", "period"),
                                             ["upload_id", "period"])
    out = sides.groupBy("upload_id", "prev_upload_id", "period", "geo").agg(
        F.coalesce(F.sum("prev"), F.lit(0)).cast("decimal(30,6)").alias("prev_total"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("decimal(30,6)").alias("new_total"),
    )
    return out.withColumn("change", (F.col("new_total") - F.col("prev_total")).cast("decimal(31,6)"))


# Rollups over unified bookings -------------------------------------------------------

def acv_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly won contract value, NACV and deal count by geo."""
    return reports.acv_by_geo(merged_frame(spark, tables_dir))


def acv_by_geo_with_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``acv_by_geo`` but counting closed-pending deals too."""
    return reports.acv_by_geo(merged_frame(spark, tables_dir), won_only=False)


def acv_by_new_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly won contract value by geo and new-versus-existing status."""
    return reports.acv_by_new_existing(merged_frame(spark, tables_dir))


def acv_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly won contract value per product, sales-led and CPI."""
    return reports.acv_by_product(merged_frame(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won contract value per product over all months, non-zero totals only, largest first."""
    return reports.product_totals(reports.acv_by_product(merged_frame(spark, tables_dir)))


def acv_by_product_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly won contract value per reporting product family."""
    return reports.acv_by_product_family(merged_frame(spark, tables_dir), Tables(spark, tables_dir).product_mapping)


def acv_by_channel_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly won contract value and rows by fulfilment channel and segment."""
    return reports.acv_by_channel_segment(merged_frame(spark, tables_dir))


def acv_ytd_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and year-to-date won contract value by geo."""
    return reports.acv_ytd_by_geo(merged_frame(spark, tables_dir))


def top_deals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest won deal rows of each month."""
    return reports.top_deals_by_month(merged_frame(spark, tables_dir))


def top_customers_by_acv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the most won contract value in calendar 2025."""
    return reports.top_customers_by_acv(merged_frame(spark, tables_dir), "2025-01-01", "2025-12-01")


def new_logos_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose first won booking falls in each month, with that month's value."""
    return reports.new_logos_by_month(merged_frame(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct won customers per month."""
    return reports.approx_distinct_customers(merged_frame(spark, tables_dir))


def deal_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deal-size percentiles per geo."""
    return reports.deal_size_quantiles(merged_frame(spark, tables_dir))
