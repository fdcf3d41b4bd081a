"""Fixity audit of web archives: find damaged records without comparing every record.

Each replica of an archive is hashed into a Merkle tree. Leaves are ranges of ``RANGE_BYTES`` of
the archive, which hash the digests and offsets of the records that begin there; above them,
each node hashes up to ``FAN_OUT`` children in order. The audit compares roots and descends only
below nodes that differ, down to the records.

``audit`` takes tables of records, ``audit_files`` folders of WARC files. There a record ends where the
next begins, so a text that quotes a record's beginning is split, alike in all replicas. Bytes lost
or added move all later records of that file, which then count as missing and extra.

A record without content has the digest of an empty one. Records that share an archive and
offset are one place with several contents. A replica without records lacks them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm.columns import stored

RANGE_BYTES = 64 << 10
FAN_OUT = 16
PAGES_PER_ARCHIVE = 1000
# What stands between two records, with the beginning of the next.
BETWEEN_RECORDS = "\r\n\r\nWARC/"


def warc_records(pages: DataFrame) -> DataFrame:
    """``archive, offset, page_id, record``: pages (``page_id, url, html``) as the WARC records of archive files.

    An archive holds ``PAGES_PER_ARCHIVE`` consecutive ids. Missing addresses and contents are left empty.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(
        F.concat(F.lit("pages-"), F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1)).cast("string"), F.lit(".warc")).alias("archive"),
        "page_id", F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, offset, digest`` of each record in the ``.warc`` and ``.warc.gz`` files of a folder.

    Offsets count unpacked bytes. Large plain files are read by several tasks. Only digests and
    lengths are shuffled, never contents.
    """
    read = spark.read.text(folder, lineSep=BETWEEN_RECORDS).select(
        F.regexp_replace("_metadata.file_name", r"\.gz$", "").alias("archive"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.octet_length("value").alias("size"),
        F.sha2(F.col("value").cast("binary"), 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    # The separator's last five bytes already belong to the next record.
    offset = F.coalesce(F.sum(F.col("size") + len(BETWEEN_RECORDS)).over(before) - len("WARC/"), F.lit(0))
    return read.where(F.col("archive").endswith(".warc")).select("archive", offset.alias("offset"), "digest")


def record_digests(records: DataFrame) -> DataFrame:
    """``archive, offset, digest`` of each place in the archives."""
    digest = F.sha2(F.coalesce(F.col("record"), F.lit("").cast("binary")), 256)
    return records.groupBy("archive", "offset").agg(F.array_join(F.array_sort(F.collect_list(digest)), "").alias("digest"))


def _parents(nodes: DataFrame, at: str, size: int) -> DataFrame:
    """``archive, node, digest``: one node for each ``size`` places of ``nodes``, in order."""
    children = F.array_sort(F.collect_list(F.struct(at, "digest")))
    spelled = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c[at].cast("string"), c["digest"])), ",")
    return nodes.groupBy("archive", F.floor(F.col(at) / size).alias("node")).agg(F.sha2(spelled, 256).alias("digest"))


def merkle_tree(digests: DataFrame, height: int) -> list[DataFrame]:
    """Levels of the trees over all archives, leaves first."""
    levels = [stored(_parents(digests, "offset", RANGE_BYTES), "merkle-level")]
    for _ in range(height):
        levels.append(stored(_parents(levels[-1], "node", FAN_OUT), "merkle-level"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    """``archive``, ``place`` and both digests, where they are not equal."""
    both = ours.withColumnRenamed("digest", "ours").join(theirs.withColumnRenamed("digest", "theirs"), ["archive", place], "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, state`` of each record that a replica has changed, lacks (missing) or adds (extra)."""
    return _audit(record_digests(records), record_digests(replica))


def audit_files(spark: SparkSession, folder: str, replica: str) -> DataFrame:
    """``audit`` for the WARC files of two folders, which are matched by name."""
    return _audit(file_digests(spark, folder), file_digests(spark, replica))


def _audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    sides = [stored(side, "record-digests") for side in (ours, theirs)]
    # Both trees need one height, which the longest archive sets.
    end = max(side.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for side in sides)
    height, ranges = 0, end // RANGE_BYTES + 1
    while ranges > 1:
        height, ranges = height + 1, -(-ranges // FAN_OUT)
    trees = [merkle_tree(side, height) for side in sides]

    suspect = _differing(trees[0][height], trees[1][height], "node").select("archive", "node")
    for level in range(height - 1, -1, -1):
        below = [_below(tree[level], suspect, "node", FAN_OUT) for tree in trees]
        suspect = stored(_differing(*below, "node").select("archive", "node"), "merkle-suspects")
    found = _differing(*(_below(side, suspect, "offset", RANGE_BYTES) for side in sides), "offset")
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return found.select("archive", "offset", state.alias("state"))


def _below(nodes: DataFrame, suspect: DataFrame, at: str, size: int) -> DataFrame:
    """Children of the suspect nodes."""
    parents = suspect.toDF("archive", "parent")
    return nodes.withColumn("parent", F.floor(F.col(at) / size)).join(parents, ["archive", "parent"], "left_semi").drop("parent")
