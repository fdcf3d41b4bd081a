"""Versions of workbook deals: what each upload changed, and the bookings as they once stood.

A deal is a CRM id within a month; rows without an id are one deal. An upload covers a month
when it has deal rows there, and then replaces the month whole. A deal's *state* is the bag of
its rows in one upload. Equal states of uploads that follow each other in a month are one
version, valid from its first upload up to the next one that covers the month.

States are compared by sums of hashes, which partial aggregation computes in any order, so a
deal with very many rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.schemas import FLASH_COLUMNS
from closebook.session import cut_lineage

DEAL = ["period", "opp_id"]
#: Columns in which two states of a deal are compared. Even the deal's own keys differ in their number of rows.
COMPARED = sorted(set(FLASH_COLUMNS) - {"file", "upload_id"})


def deal_states(deals: DataFrame) -> DataFrame:
    """Per deal and upload: number and value of its rows, and digests of the rows and of each column."""
    # A null's hash is a number too, so values that change places within a row change the row's hash.
    hashes = deals.select(*DEAL, "upload_id", "total_acv_usd", "is_closed_won",
                          *[F.xxhash64(c).alias(f"h_{c}") for c in COMPARED])
    parts = [f"h_{c}" for c in COMPARED]
    digests = [F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts), *map(F.col, parts)]
    return hashes.groupBy(*DEAL, "upload_id").agg(
        F.count(F.lit(1)).alias("deal_rows"),
        F.sum("total_acv_usd").alias("total_acv_usd"),
        F.coalesce(F.sum(F.when(F.col("is_closed_won"), F.col("total_acv_usd"))), F.lit(0)).cast("decimal(30,6)").alias("won_acv_usd"),
        F.array(*[F.sum(d.cast("decimal(20,0)")) for d in digests]).alias("digests"),
    )


def deal_versions(deals: DataFrame) -> DataFrame:
    """One row per version of each deal, with the columns whose values, repeats counted, it changed.

    ``valid_to`` is null while a version stands. ``changed`` is null for a deal that is new, or that
    the upload before had left out.
    """
    states = cut_lineage(deal_states(deals))
    months = Window.partitionBy("period").orderBy("upload_id")  # one row per upload
    covering = states.select("period", "upload_id").distinct().select(
        "period", "upload_id", F.row_number().over(months).alias("place"),
        F.lead("upload_id").over(months).alias("next_upload"))
    uploads = Window.partitionBy(*DEAL).orderBy("place")
    before = F.lag(F.struct("place", "digests")).over(uploads)
    rows = states.join(covering, ["period", "upload_id"]).withColumn("before", before)
    follows = F.coalesce(F.col("before.place") == F.col("place") - 1, F.lit(False))
    # The digests of columns follow the two of whole rows.
    changed = F.filter(F.array(*map(F.lit, COMPARED)), lambda _, i: F.get("digests", i + 2) != F.get("before.digests", i + 2))
    rows = rows.withColumns({
        "starts": ~(follows & (F.col("digests") == F.col("before.digests"))),
        "changed": F.when(follows, changed),
    }).withColumn("version", F.count_if("starts").over(uploads))
    return rows.groupBy(*DEAL, "version").agg(
        F.min("upload_id").alias("valid_from"), F.max_by("next_upload", "place").alias("valid_to"),
        *[F.max(c).alias(c) for c in ("deal_rows", "total_acv_usd", "won_acv_usd")],
        F.min_by("changed", "place").alias("changed"),
    ).drop("version")


def _of_version(rows: DataFrame, versions: DataFrame) -> DataFrame:
    keys = versions.select(*[F.col(c).alias(f"v_{c}") for c in (*DEAL, "valid_from")])
    return rows.join(keys, (F.col("period") == F.col("v_period")) & F.col("opp_id").eqNullSafe(F.col("v_opp_id"))
                     & (F.col("upload_id") == F.col("v_valid_from")), "left_semi")


def version_rows(deals: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows of each version once, from the upload that brought it."""
    return _of_version(deals, versions)


def bookings_after(rows: DataFrame, versions: DataFrame, upload_id: int) -> DataFrame:
    """The workbook bookings as they stood after an upload, from the rows of ``version_rows``.

    ``file`` and ``upload_id`` name where a row first stood as it is.
    """
    return _of_version(rows, versions.where(
        (F.col("valid_from") <= upload_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > upload_id))))
