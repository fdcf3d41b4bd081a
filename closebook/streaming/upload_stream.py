"""Incremental ingest of workbook uploads as their decoded rows arrive.

Each file arrives whole, in any order and batching, possibly more than once. Every
micro-batch (``foreachBatch``):

1. drops repeated copies of a row (``file, sheet, row_no`` identify it),
2. skips files an earlier batch already processed (the audit written so far),
3. validates the new files, writes their deal rows and audit rows under a folder named
   for the batch id, and
4. publishes a new lock version computed from all stored deal rows.

A batch replayed after a restart rewrites its own folders with the same content, so the
stored rows never lose or duplicate a file. Failing files are recorded in the audit
(quarantined) and contribute no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from closebook.config import FlashConfig
from closebook.operators import flash, periods
from closebook.schemas import FLASH_COLUMNS, conform
from closebook.streaming.versioned import write_version


class UploadStreamStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, before: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        return df if before is None else df.where(F.col("batch_id") < before)

    def processed_files(self, before: int) -> DataFrame | None:
        audit = self._read("audit", before)
        return None if audit is None else audit.select("file").distinct()

    def deals(self, upto: int | None = None) -> DataFrame:
        df = self._read("deals")
        if df is None:
            return conform(self.spark.createDataFrame([], "file string"), FLASH_COLUMNS).limit(0)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return conform(df, FLASH_COLUMNS)

    def audit(self) -> DataFrame | None:
        return self._read("audit")


def start_upload_ingest(rows: DataFrame, store: UploadStreamStore, checkpoint: str, cutoff,
                        cfg: FlashConfig = FlashConfig(), trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``rows`` is a streaming DataFrame of decoded sheet rows."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["file", "sheet", "row_no"])
        done = store.processed_files(batch_id)
        if done is not None:
            batch = batch.join(done, "file", "left_anti")
        batch = batch.persist()
        try:
            catalog = flash.file_catalog(batch, cfg).persist()
            deals = flash.flash_deals(batch, cutoff, cfg, catalog=catalog)
            (conform(deals, FLASH_COLUMNS).write.mode("overwrite").partitionBy("period")
             .parquet(f"{store.root}/deals/batch_id={batch_id}"))
            audit = flash.ingest_audit(catalog, deals)
            audit.write.mode("overwrite").parquet(f"{store.root}/audit/batch_id={batch_id}")
            catalog.unpersist()
        finally:
            batch.unpersist()
        write_version(periods.period_locks(store.deals(upto=batch_id)), f"{store.root}/locks", batch_id)

    writer = rows.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
