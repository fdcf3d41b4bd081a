"""Corrections to stored monthly reports when uploads replace months.

A report holds one value per month and group. Each source of a month, first the CRM and then
one upload after the other, replaces the month whole. So a source's value enters the report with
a plus, and leaves it with a minus when the month's next source arrives. The sums of these signed
values are the corrections. They need no pass over bookings that were reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import PRODUCTS
from closebook.operators import reports

GROUP = ["report", "period", "geo", "product", "new_vs_existing"]
#: What the three reports read of the bookings.
REPORTED = ["upload_id", "period", "geo", "new_vs_existing", "uoid", "is_closed_won", "total_acv_usd", "nacv_usd",
            *[f"{p}_{part}" for p in PRODUCTS for part in ("sl", "cpi")]]


def report_values(bookings: DataFrame) -> DataFrame:
    """Values by geo, by product and by customer status of each source (``upload_id``, null for the CRM)."""
    sources = bookings.withColumn("period", F.struct("upload_id", "period"))
    found = {
        "geo": (reports.acv_by_geo(sources), "total_acv_usd"),
        "product": (reports.acv_by_product(sources), "total"),
        "new_existing": (reports.acv_by_new_existing(sources), "total_acv_usd"),
    }
    parts = [df.select(
        F.col("period.upload_id").alias("upload_id"), F.lit(name).alias("report"), F.col("period.period").alias("period"),
        *[(F.col(k) if k in df.columns else F.lit(None).cast("string")).alias(k) for k in GROUP[2:]],
        F.col(value).cast("decimal(31,6)").alias("value"),
    ) for name, (df, value) in found.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def corrections(values: DataFrame, covered: DataFrame, stored: DataFrame) -> DataFrame:
    """What each new source changes: the new ``total`` of a group, and its ``change``, never 0.

    ``values`` comes from ``report_values``, ``covered`` names each upload's months (``upload_id,
    period``), and ``stored`` holds the reports so far (``GROUP`` and ``value``).
    """
    # Before the first new upload of a month stands what is stored, or the CRM: null.
    uploads = covered.select("upload_id", "period").where("upload_id IS NOT NULL").distinct()
    sources = uploads.unionByName(uploads.select(F.lit(None).cast("bigint").alias("upload_id"), "period").distinct())
    order = Window.partitionBy("period").orderBy(F.col("upload_id").asc_nulls_first())  # one row per upload
    following = sources.select(F.col("upload_id").alias("source"), F.col("period").alias("month"),
                               F.lead("upload_id").over(order).alias("next_upload")).where("next_upload IS NOT NULL")
    standing = values.unionByName(stored.select(F.lit(None).cast("bigint").alias("upload_id"), *GROUP, "value"))
    leaving = standing.join(following, (F.col("period") == F.col("month")) & F.col("upload_id").eqNullSafe(F.col("source")))
    signed = values.select("upload_id", *GROUP, F.col("value").alias("total"), F.col("value").alias("change")).unionByName(
        leaving.select(F.col("next_upload").alias("upload_id"), *GROUP, F.lit(0).cast("decimal(31,6)").alias("total"),
                       (-F.col("value")).alias("change")))
    return signed.groupBy("upload_id", *GROUP).agg(
        F.sum("total").cast("decimal(31,6)").alias("total"), F.sum("change").cast("decimal(32,6)").alias("change"),
    ).where("change <> 0")


def current_values(changes: DataFrame) -> DataFrame:
    """The reports as they stand: the sum of each group's changes, without groups at 0."""
    return changes.groupBy(*GROUP).agg(F.sum("change").cast("decimal(31,6)").alias("value")).where("value <> 0")
