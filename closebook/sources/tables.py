"""Readers for the warehouse tables the close reads.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder the caller
passes. Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "accounts", "opportunities", "opportunity_periods", "fx_rates", "sheet_rows",
    "arr_balances", "employees", "departments", "ledger_lines", "finance_overrides",
    "product_mapping", "acv_controls", "arr_details", "retention_reported", "hr_headcount",
    "regression_accounts",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one warehouse table."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Named access to the warehouse tables in one folder: ``Tables(spark, d).accounts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
