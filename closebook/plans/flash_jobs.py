"""Named jobs over the workbook uploads: parsing, validation, quarantine reports, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.config import AMOUNT_FIELDS, DATE_FIELDS, PRODUCT_AMOUNT_FIELDS, FlashConfig
from closebook.functions import cells as C
from closebook.operators import flash
from closebook.operators.periods import BookingsStore
from closebook.plans import defaults as D
from closebook.schemas import FLASH_COLUMNS
from closebook.session import new_workspace
from closebook.sources.tables import Tables

INGEST = FlashConfig()
SINGLE_SHEET = FlashConfig(data_sheets=(D.FLASH_SHEET,))


def _sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sheet_rows


def loaded_deals(spark: SparkSession, tables_dir: str, cfg: FlashConfig = INGEST,
                 uploads: list[int] | None = None) -> DataFrame:
    """Deal rows of every upload file that passes validation (with ``row_no``), or of some uploads."""
    rows = _sheet_rows(spark, tables_dir)
    if uploads is not None:
        rows = rows.where(F.col("upload_id").isin(uploads))
    return flash.flash_deals(rows, D.FLASH_CUTOFF, cfg)


def flash_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned closed-deal rows of the current-year deal sheet of every valid upload."""
    return loaded_deals(spark, tables_dir, SINGLE_SHEET).select(*FLASH_COLUMNS)


def flash_header_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header text → last column position, per file and data sheet."""
    return flash.header_positions(_sheet_rows(spark, tables_dir), INGEST.data_sheets, INGEST.header_row)


def flash_cell_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed values of every data row of valid uploads, blank rows included, unfiltered."""
    rows = _sheet_rows(spark, tables_dir)
    coerced = flash.coerce_fields(flash.bound_rows(rows, flash.file_catalog(rows, INGEST), INGEST))
    return coerced.select("file", "row_no", "ucid", "stage", "tier", "fulfillment_channel",
                          "eom", "close_date", "total_acv_usd")


def flash_unreadable_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty amount and date cells that cannot be read and would silently become 0 or null."""
    rows = _sheet_rows(spark, tables_dir)
    bound = flash.bound_rows(rows, flash.file_catalog(rows, INGEST), INGEST)
    checks = [
        f"struct({C.sql_string(INGEST.headers[name])} AS header, c_{name} AS cell, {rule(f'c_{name}')} AS bad)"
        for names, rule in ((AMOUNT_FIELDS, C.unreadable_amount_sql), (DATE_FIELDS, C.unreadable_day_sql))
        for name in names
    ]
    exploded = bound.selectExpr("file", "row_no", f"explode(array({', '.join(checks)})) AS c")
    return exploded.where("c.bad").select(
        "file", "row_no", F.col("c.header").alias("header"),
        F.col("c.cell.kind").alias("kind"), F.col("c.cell.text").alias("text"),
    )


def flash_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal rows whose Total ACV differs from the sum of their 32 product amounts by over a cent."""
    deals = loaded_deals(spark, tables_dir)
    product_sum = sum((F.col(c) for c in PRODUCT_AMOUNT_FIELDS), F.lit(0)).cast("decimal(22,6)")
    out = deals.select("file", "row_no", "opp_id", "total_acv_usd", product_sum.alias("product_sum"))
    out = out.withColumn("difference", (F.col("total_acv_usd") - F.col("product_sum")).cast("decimal(23,6)"))
    return out.where(F.abs("difference") > F.lit(0.01).cast("decimal(3,2)"))


def flash_duplicate_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals (by CRM id) appearing more than once inside one upload file."""
    deals = loaded_deals(spark, tables_dir).where(F.col("opp_id").isNotNull())
    return deals.groupBy("file", "opp_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct(F.struct(*FLASH_COLUMNS)) == 1).alias("identical"),
    ).where(F.col("copies") > 1)


def ingest_uploads(spark: SparkSession, sheet_rows: DataFrame, store: BookingsStore,
                   cfg: FlashConfig = INGEST, cutoff=D.FLASH_CUTOFF) -> DataFrame:
    """Validate every file, quarantine failures, store deal rows, switch locks, write the audit.

    Returns the per-file audit as written. Files that fail validation contribute no rows;
    the rest are stored by upload and month, and the locks move to the newest upload of
    each month they cover.
    """
    catalog = flash.file_catalog(sheet_rows, cfg).persist()
    deals = flash.flash_deals(sheet_rows, cutoff, cfg, catalog=catalog).persist()
    try:
        store.ingest(deals)
        audit = flash.ingest_audit(catalog, deals)
        store.write_audit(audit)
    finally:
        deals.unpersist()
        catalog.unpersist()
    return store.audit()


def flash_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every upload into a fresh store and return the per-file audit."""
    store = BookingsStore(spark, new_workspace(spark, "bookings"))
    return ingest_uploads(spark, _sheet_rows(spark, tables_dir), store)


def bookings_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all uploads by month and return the stored bookings readers see afterwards."""
    store = BookingsStore(spark, new_workspace(spark, "bookings"))
    ingest_uploads(spark, _sheet_rows(spark, tables_dir), store)
    return store.current().select(*FLASH_COLUMNS)


# DuckDB statement of what the header binding returns; tests compare the job with it.
FLASH_HEADER_BINDING_SQL = r"""
WITH cells AS (
  SELECT file, sheet, cells[i] AS c, CAST(i - 1 AS INTEGER) AS position
  FROM (SELECT file, sheet, cells, generate_subscripts(cells, 1) AS i FROM sheet_rows
        WHERE row_no = 1 AND sheet IN ('2025 Data', '2026 Data')))
SELECT file, sheet,
  regexp_replace(c.text, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS header,
  max(position) AS position
FROM cells WHERE c IS NOT NULL AND c.text IS NOT NULL GROUP BY ALL"""
