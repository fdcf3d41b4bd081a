"""Monthly S&M expense maintained from a stream of ledger lines.

Lines may arrive in any order and batching, late (weeks after their period) and repeated
(the same ``line_id`` in different batches). Deduplication therefore keeps every seen
``line_id`` in the state store rather than relying on an event-time watermark, which
would drop a copy that arrives after the watermark passed. The department groups are a
small static side joined to the stream. The aggregate (one row per period) is written
as a whole new version each batch, so late lines simply revise their period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.operators import ledger
from closebook.streaming.versioned import read_latest, write_version


def start_sm_expense(lines: DataFrame, departments: DataFrame, output: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the stream; ``lines`` is a streaming DataFrame of ledger lines."""
    groups = ledger.department_rollup(ledger.department_closure(departments)).select(
        "department_id", "effective_function_group")
    posted = lines.where(F.col("is_posting") == F.lit(True)).select(
        "line_id", "posting_period", "department_id", "amount").dropDuplicates(["line_id"])
    joined = posted.join(groups, "department_id", "left")
    fg = F.col("effective_function_group")
    agg = joined.groupBy(F.col("posting_period").alias("period")).agg(
        F.sum(F.when(fg == "Sales", F.col("amount"))).alias("sales"),
        F.sum(F.when(fg == "Marketing", F.col("amount"))).alias("marketing"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_sm_expense(spark: SparkSession, output: str) -> DataFrame:
    """The maintained table in the ``sm_expense`` shape."""
    latest = read_latest(spark, output)
    if latest is None:
        return spark.createDataFrame([], "period date, sales_expense decimal(28,2), "
                                         "marketing_expense decimal(28,2), sm_expense decimal(29,2)")
    out = latest.select(
        "period",
        F.coalesce("sales", F.lit(0)).cast("decimal(28,2)").alias("sales_expense"),
        F.coalesce("marketing", F.lit(0)).cast("decimal(28,2)").alias("marketing_expense"),
    )
    return out.withColumn("sm_expense", (F.col("sales_expense") + F.col("marketing_expense")).cast("decimal(29,2)"))
