"""Choosing one source per month: upload locks, the bookings store and the merge.

A month is *locked* to the newest workbook upload that has deal rows in it; every other
month comes from the live CRM build. Months never mix sources.

Storage layout under a store root (all on the shared filesystem)::

    deals/upload_id=<U>/file_key=<F>/period=<P>/   the deal rows of each file of an upload
    locks/version=<N>/                             the whole lock table, one new version per update
    audit/upload_id=<U>/file_key=<F>/              the audit row of each ingested file

An upload's rows are written before the lock table is switched, and readers resolve
the current rows through the newest lock version, so a reader never sees a month
half replaced. Writing a file replaces only its own partitions (dynamic partition
overwrite), so the files of an upload may arrive separately, and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from closebook.schemas import FLASH_COLUMNS, MERGED_COLUMNS, conform, ddl
from closebook.session import spread_for_write

LOCK_COLUMNS = ["period", "source", "upload_id"]

# Stored tables are read with declared schemas, as a folder without rows has none of its own.
DEALS_SCHEMA = ddl(FLASH_COLUMNS)
LOCKS_SCHEMA = "period date, source string, upload_id bigint, version int"
AUDIT_SCHEMA = """file string, upload_id bigint, data_sheet string, status string, missing array<string>, rows_in bigint,
                  rows_out bigint, won_rows bigint, pending_rows bigint, periods array<date>"""


def period_locks(deals: DataFrame) -> DataFrame:
    """Per month present among workbook deal rows: the largest upload_id having rows in it."""
    return deals.groupBy("period").agg(
        F.lit("flash").alias("source"), F.max("upload_id").cast("bigint").alias("upload_id"),
    ).select(*LOCK_COLUMNS)


def known_locks(locks: DataFrame) -> DataFrame:
    """The same locks, computed now, as constants in later plans; there is one row per month."""
    return locks.sparkSession.createDataFrame(locks.toArrow())


def update_locks(locks: DataFrame | None, deals: DataFrame) -> DataFrame:
    """Locks after adding uploads: a month switches only to a larger upload_id."""
    new = period_locks(deals)
    if locks is None:
        return new
    both = locks.select(*LOCK_COLUMNS).unionByName(new)
    return both.groupBy("period").agg(
        F.lit("flash").alias("source"), F.max("upload_id").cast("bigint").alias("upload_id"),
    ).select(*LOCK_COLUMNS)


def locked_rows(flash: DataFrame, locks: DataFrame) -> DataFrame:
    """Workbook rows of each locked month from its winning upload (all files, repeats kept).

    The lock table has exactly one row per month, so its size is bounded by the length of
    the history (hundreds of rows for decades) whatever the data volume: always broadcast.
    """
    keys = F.broadcast(locks.select("period", "upload_id"))
    return flash.join(keys, ["period", "upload_id"], "left_semi")


def merge_bookings(flash: DataFrame, live: DataFrame, locks: DataFrame) -> DataFrame:
    """Unified bookings: locked months wholly from their upload, other months from live."""
    lock_months = F.broadcast(locks.select("period"))
    from_flash = conform(locked_rows(flash, locks), MERGED_COLUMNS)
    from_live = conform(live.join(lock_months, "period", "left_anti"), MERGED_COLUMNS)
    return from_flash.unionByName(from_live)


class BookingsStore:
    """Workbook bookings kept by upload, with a versioned lock table choosing the months."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def deals_path(self) -> str:
        return f"{self.root}/deals"

    @property
    def locks_path(self) -> str:
        return f"{self.root}/locks"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    def _read(self, path: str, schema: str) -> DataFrame | None:
        """A stored table, or None before it was first written."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, path: str, schema: str) -> DataFrame:
        """A stored table, which is empty before it was first written."""
        df = self._read(path, schema)
        return self.spark.createDataFrame([], schema) if df is None else df

    def write_uploads(self, deals: DataFrame) -> None:
        """Store deal rows of one or more files, replacing only those files' partitions."""
        keys = ["upload_id", "file_key", "period"]
        rows = spread_for_write(_with_file_key(conform(deals, FLASH_COLUMNS)), keys)
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(self.deals_path))

    def write_audit(self, audit: DataFrame) -> None:
        (_with_file_key(audit).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("upload_id", "file_key").parquet(self.audit_path))

    def locks(self) -> DataFrame | None:
        """The newest complete lock table, or None before the first upload."""
        versions = self._read(self.locks_path, LOCKS_SCHEMA)
        if versions is None:
            return None
        newest = versions.agg(F.max("version").alias("version"))
        return versions.join(F.broadcast(newest), "version", "left_semi").select(*LOCK_COLUMNS)

    def _next_version(self) -> int:
        versions = self._read(self.locks_path, LOCKS_SCHEMA)
        if versions is None:
            return 1
        row = versions.agg(F.max("version")).first()
        return int(row[0] or 0) + 1

    def switch_locks(self, locks: DataFrame) -> None:
        """Publish a whole new lock table as the next version."""
        version = self._next_version()
        (locks.select(*LOCK_COLUMNS).coalesce(1).write.mode("error")
         .parquet(f"{self.locks_path}/version={version}"))

    def ingest(self, deals: DataFrame) -> None:
        """Store uploads' deal rows, then switch the locks to cover their months."""
        cached = deals.is_cached  # then the caller still needs them
        deals = deals.persist()
        try:
            self.write_uploads(deals)
            self.switch_locks(_materialize(update_locks(self.locks(), deals)))
        finally:
            if not cached:
                deals.unpersist()

    def deals(self) -> DataFrame:
        """Every stored upload's rows."""
        return conform(self.read(self.deals_path, DEALS_SCHEMA), FLASH_COLUMNS)

    def audit(self) -> DataFrame:
        """One row per ingested file."""
        return self.read(self.audit_path, AUDIT_SCHEMA).select(*StructType.fromDDL(AUDIT_SCHEMA).names)

    def current(self) -> DataFrame:
        """The stored bookings as readers see them: each month from its locked upload."""
        locks = self.locks()
        if locks is None:
            return conform(self.spark.createDataFrame([], "period date"), FLASH_COLUMNS).limit(0)
        return locked_rows(self.deals(), locks)


def _with_file_key(df: DataFrame) -> DataFrame:
    """Add the folder name of each row's file, whose own name may hold any characters."""
    return df.withColumn("file_key", F.concat(F.lit("f"), F.md5(F.col("file").cast("binary"))))


def _materialize(df: DataFrame) -> DataFrame:
    """Evaluate a small frame before the table it was read from is overwritten."""
    return df.checkpoint(eager=True)
