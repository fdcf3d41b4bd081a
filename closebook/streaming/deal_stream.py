"""Open-month geo totals kept current from the CRM deal feed.

The feed may deliver several versions of a deal in any order. A streaming aggregation
keyed by ``opp_id`` keeps the newest version (greatest ``modified_at``, ties broken by
the row's values) in the state store and emits changed deals each batch. Each batch
merges those into the table of currently qualifying open-month deals, written as a new
version, so a deal that moves out of the month or is deleted drops out. The totals
are the live check totals over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.operators import live
from closebook.streaming.versioned import read_latest, write_version


def start_open_month_deals(deals: DataFrame, start, end, as_of, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``deals`` is a streaming DataFrame of opportunity rows."""
    others = [c for c in deals.columns if c not in ("opp_id", "modified_at")]
    newest = deals.groupBy("opp_id").agg(F.max(F.struct("modified_at", *others)).alias("v"))
    keep = live.closed_deal_filter(start, end, as_of)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("opp_id", "v.*")
        current = read_latest(spark, output, before=batch_id)
        kept = changed.where(keep)
        if current is not None:
            kept = current.join(changed.select("opp_id"), "opp_id", "left_anti").unionByName(kept)
        write_version(kept, output, batch_id)

    writer = newest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_deals(spark: SparkSession, output: str, schema) -> DataFrame:
    latest = read_latest(spark, output)
    return latest if latest is not None else spark.createDataFrame([], schema)
