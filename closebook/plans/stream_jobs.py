"""Named jobs that maintain results from streams over the warehouse tables.

Each job streams one table (file source, processing everything available), lets the
stream maintain its output in a fresh workspace on the shared filesystem, and returns
the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.config import GEO_SUMMARY_PRODUCTS, FlashConfig
from closebook.operators import live
from closebook.plans import defaults as D
from closebook.session import new_workspace
from closebook.sources.tables import Tables
from closebook.streaming import deal_stream, ledger_stream, upload_stream
from closebook.streaming.versioned import stream_glob


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    reader = spark.readStream.schema(getattr(t, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(t.path(name)))


def incremental_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest workbook rows as a stream; return the stored deal rows."""
    ws = new_workspace(spark, "upload-stream")
    store = upload_stream.UploadStreamStore(spark, f"{ws}/store")
    q = upload_stream.start_upload_ingest(_stream(spark, tables_dir, "sheet_rows"), store,
                                          f"{ws}/checkpoint", D.FLASH_CUTOFF, FlashConfig())
    q.awaitTermination()
    return store.deals()


def sm_expense_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain monthly S&M expense from ledger lines read as a stream."""
    ws = new_workspace(spark, "sm-stream")
    q = ledger_stream.start_sm_expense(_stream(spark, tables_dir, "ledger_lines"),
                                       Tables(spark, tables_dir).departments, f"{ws}/out", f"{ws}/checkpoint")
    q.awaitTermination()
    return ledger_stream.current_sm_expense(spark, f"{ws}/out")


def live_month_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep open-month geo check totals current from the deal feed read as a stream."""
    ws = new_workspace(spark, "deal-stream")
    t = Tables(spark, tables_dir)
    q = deal_stream.start_open_month_deals(_stream(spark, tables_dir, "opportunities"), D.OPEN_MONTH_START,
                                           D.OPEN_MONTH_END, D.AS_OF, f"{ws}/out", f"{ws}/checkpoint")
    q.awaitTermination()
    deals = deal_stream.current_deals(spark, f"{ws}/out", t.opportunities.schema)
    return live.live_geo_summary(deals, t.accounts, t.fx_rates, D.OPEN_MONTH_START, D.OPEN_MONTH_END, D.AS_OF,
                                 GEO_SUMMARY_PRODUCTS)
