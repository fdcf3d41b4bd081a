"""The audit finds exactly the damage done to a replica."""

import gzip

import pytest
from pyspark.sql import functions as F

from closebook.llm.fixity import audit, audit_files, file_digests, warc_records


@pytest.fixture(scope="module")
def records(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    odd = spark.createDataFrame([(5000, None, None), (5000, "http://x", ""), (None, "u", "h")], pages.schema)
    return warc_records(pages.union(odd)).cache()


def test_records_follow_each_other(records):
    rows = records.orderBy("archive", "offset").collect()
    for a, b in zip(rows, rows[1:]):
        assert b.offset == (a.offset + len(a.record) if a.archive == b.archive else 0)
    assert all(r.record.startswith(b"WARC/1.1\r\n") and r.record.endswith(b"\r\n\r\n") for r in rows)


def test_damage_is_located(records):
    # Deliberately damaged copy, made up for the test.
    damaged = (records.where("page_id IS NULL OR page_id <> 17")
               .withColumn("record", F.when(F.col("page_id").isin(3, 200), F.lit(b"broken")).otherwise(F.col("record")))
               .withColumn("offset", F.when(F.col("page_id") == 99, F.col("offset") + 1).otherwise(F.col("offset"))))
    at = {r.page_id: (r.archive, r.offset) for r in records.collect()}
    moved = (at[99][0], at[99][1] + 1)
    want = {(*at[3], "changed"), (*at[200], "changed"), (*at[17], "missing"), (*at[99], "missing"), (*moved, "extra")}
    assert {tuple(r) for r in audit(records, damaged).collect()} == want


def test_equal_and_empty_replicas(records):
    assert audit(records, records).count() == 0
    assert audit(records.limit(0), records.limit(0)).count() == 0
    assert audit(records, records.limit(0)).where("state = 'missing'").count() == records.select("archive", "offset").distinct().count()


def test_archive_files(spark, records, tmp_path):
    """Files are written, damaged and audited; binary content and small read splits make no difference."""
    files, at = {}, {}
    for r in records.orderBy("archive", "offset").collect():
        own = bytes(r.record).replace(b"<p>", b"\xff\x00\r\n\r\n")
        at[r.page_id] = (r.archive, len(files.get(r.archive, b"")))
        files[r.archive] = files.get(r.archive, b"") + own
    for side in ("ours", "theirs", "packed"):
        (tmp_path / side).mkdir()
        (tmp_path / side / "notes.txt").write_text("not an archive")
    # Deliberately damaged copy, made up for the test.
    broken = {name: bytearray(data) for name, data in files.items()}
    for page in (3, 200):
        name, offset = at[page]
        broken[name][offset + 40] ^= 1
    for name, data in files.items():
        (tmp_path / "ours" / name).write_bytes(data)
        (tmp_path / "theirs" / name).write_bytes(broken[name])
        (tmp_path / "packed" / f"{name}.gz").write_bytes(gzip.compress(data[:5000]) + gzip.compress(data[5000:]))

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        ours = file_digests(spark, str(tmp_path / "ours"))
        assert sorted((r.archive, r.offset) for r in ours.collect()) == sorted(_starts(files))
        assert {tuple(r) for r in audit_files(spark, str(tmp_path / "ours"), str(tmp_path / "theirs")).collect()} == {
            (*at[3], "changed"), (*at[200], "changed")}
        assert audit_files(spark, str(tmp_path / "ours"), str(tmp_path / "packed")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def _starts(files):
    return [(name, i) for name, data in files.items() for i in range(len(data)) if data.startswith(b"WARC/1.1\r\n", i)]
