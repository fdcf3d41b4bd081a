"""Token ids of a corpus as Parquet files that can be read in part.

Documents are written in ascending order of id, one row each, as a list column of 32-bit
token ids. Ids repeat, so they are dictionary-encoded; document ids and offsets rise, so they
are delta-encoded. Row groups and pages are small enough that the page index lets a reader
fetch the tokens of a few documents, or only their lengths, without the rest.

A missing text is an empty document, which holds only the end id. Repeated ids stay, next to
each other. An empty table gives empty files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from closebook.llm.columns import shared
from closebook.llm.encoders import WordEncoder
from closebook.llm.words import slices

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

FORMAT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
}


def encode_documents(docs: DataFrame, encoder: WordEncoder, doc_id: str = "doc_id", text: str = "text",
                     end_id: int = END_ID) -> DataFrame:
    """Documents in order of id: ``doc_id, part, start_in_part, n_tokens, tokens``.

    ``part`` numbers the runs of documents that one task encodes, in order; ``start_in_part``
    counts the tokens before a document in its run.
    """
    own_encoder = shared(docs.sparkSession, encoder)
    end = np.array([end_id], "<u4").tobytes()
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    schema = StructType([ordered.schema["doc_id"], *StructType.fromDDL(
        "part int, start_in_part long, n_tokens long, tokens array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                own = batch.slice(row, len(texts))
                ids = [own_encoder().encode(x or "") + end for x in own.column(1).to_pylist()]
                bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids])))
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array(np.full(len(texts), part, np.int32)), pa.array(before + bounds[:-1]),
                     pa.array(np.diff(bounds)), tokens], schema.names)
                before += int(bounds[-1])

    return ordered.mapInArrow(run, schema)


def write_tokens(encoded: DataFrame, path: str) -> None:
    """Write encoded documents in the format of this module."""
    encoded.write.options(**FORMAT).parquet(path)


def read_starts(spark: SparkSession, path: str) -> DataFrame:
    """Tokens before each part in the whole corpus; reads only the lengths."""
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each task that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with ``start``, the tokens of all documents before them."""
    starts = F.broadcast(read_starts(spark, path))  # one row for each task that wrote
    return (spark.read.parquet(path).join(starts, "part")
            .withColumn("start", F.col("part_start") + F.col("start_in_part"))
            .drop("part", "part_start", "start_in_part"))


def add_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "tokens"]
    schema = StructType([*(tokens.schema[c] for c in kept), StructField("ids_crc32", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], schema.names)

    return tokens.select(*kept, "tokens").mapInArrow(run, schema)
