"""Column order and types of the bookings row shared by the workbook and CRM builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import PRODUCT_AMOUNT_FIELDS

AMOUNT_TYPE = "decimal(20,6)"
MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(12,6)"

_IDENTITY = [
    "ucid", "account_name", "uoid", "opp_id", "eom", "close_date", "geo", "tier",
    "enterprise_flag", "segment", "fulfillment_channel", "new_vs_existing", "deal_type",
    "stage", "is_closed_won", "is_closed_pending",
]
_AMOUNTS = ["nacv_usd", "nacv_uplift_usd", *PRODUCT_AMOUNT_FIELDS, "total_acv_usd"]

FLASH_COLUMNS: list[str] = [*_IDENTITY, *_AMOUNTS, "data_source", "period", "file", "upload_id"]
LIVE_COLUMNS: list[str] = [
    *_IDENTITY, "fx_rate", "native_currency", *_AMOUNTS, "data_source", "period",
]
MERGED_COLUMNS: list[str] = [*LIVE_COLUMNS, "file", "upload_id"]

AMOUNT_COLUMNS: list[str] = _AMOUNTS

_TYPES = {
    **{c: "string" for c in _IDENTITY},
    "eom": "date", "close_date": "date", "period": "date",
    "is_closed_won": "boolean", "is_closed_pending": "boolean",
    "fx_rate": RATE_TYPE, "native_currency": "string",
    **{c: AMOUNT_TYPE for c in _AMOUNTS},
    "data_source": "string", "file": "string", "upload_id": "bigint", "row_no": "int",
}


def conform(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order with their declared types; absent ones become typed nulls."""
    present = set(df.columns)
    return df.select([
        (F.col(c) if c in present else F.lit(None)).cast(_TYPES[c]).alias(c) for c in columns
    ])


def ddl(columns: list[str]) -> str:
    """Declared schema of ``columns``, for reading stored tables that may hold no rows yet."""
    return ", ".join(f"{c} {_TYPES[c]}" for c in columns)
