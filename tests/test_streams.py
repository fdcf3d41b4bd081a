"""Streaming jobs: restarts, redelivered files and arbitrary batching give the batch result."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from closebook.config import FlashConfig
from closebook.plans import defaults as D
from closebook.plans import flash_jobs, metrics_jobs
from closebook.schemas import FLASH_COLUMNS
from closebook.sources.tables import Tables
from closebook.streaming import ledger_stream, upload_stream
from tests.helpers import assert_same_rows


def _split(table_path: str, key: str, out_dir: str) -> list[str]:
    """Write one Parquet file per distinct ``key`` value (the arrival unit of the stream)."""
    t = pq.read_table(table_path)
    paths = []
    for i, v in enumerate(sorted(set(t.column(key).to_pylist()), key=str)):
        p = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(t.filter(pc.equal(t.column(key), v)), p)
        paths.append(p)
    return paths


def test_upload_stream_survives_restart_and_redelivery(spark, small_dir, tmp_path):
    staged = tmp_path / "staged"
    inbox = tmp_path / "inbox"
    staged.mkdir()
    inbox.mkdir()
    files = _split(f"{small_dir}/sheet_rows.parquet", "file", str(staged))
    schema = Tables(spark, small_dir).sheet_rows.schema
    store = upload_stream.UploadStreamStore(spark, str(tmp_path / "store"))

    def run():
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 3).parquet(str(inbox))
        q = upload_stream.start_upload_ingest(rows, store, str(tmp_path / "ck"), D.FLASH_CUTOFF, FlashConfig())
        q.awaitTermination()

    half = len(files) // 2
    for p in files[:half]:
        shutil.copy(p, inbox)
    run()
    for p in files[half:]:
        shutil.copy(p, inbox)
    shutil.copy(files[0], inbox / "redelivered.parquet")
    run()
    want = flash_jobs.loaded_deals(spark, small_dir).select(*FLASH_COLUMNS).collect()
    assert_same_rows(store.deals(), want)
    audit = store.audit()
    assert audit.select("file").distinct().count() == audit.count()


def test_ledger_stream_counts_each_line_once(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # One file per accounting period, plus a second copy of one file: its lines then
    # arrive again in a later batch, and the stream must count them once.
    files = _split(f"{small_dir}/ledger_lines.parquet", "posting_period", str(tmp_path))
    for p in files:
        shutil.copy(p, inbox)
    shutil.copy(files[-1], inbox / "again.parquet")
    schema = Tables(spark, small_dir).ledger_lines.schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for limit in (5, 50):
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", limit).parquet(str(inbox))
        ledger_stream.start_sm_expense(lines, Tables(spark, small_dir).departments, out, ck).awaitTermination()
    want = metrics_jobs.sm_expense(spark, small_dir).collect()
    assert_same_rows(ledger_stream.current_sm_expense(spark, out), want)


def test_live_month_stream_matches_batch_summary(spark, small_dir):
    from closebook.plans import live_jobs, stream_jobs
    got = stream_jobs.live_month_stream(spark, small_dir)
    want = live_jobs.live_geo_summary(spark, small_dir).collect()
    assert_same_rows(got, want)
    assert got.where(F.col("geo").isNull()).count() <= 1
