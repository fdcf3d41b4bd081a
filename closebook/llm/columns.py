"""Columns computed from text on the executors, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.llm.words import Texts, slices
from closebook.session import new_workspace

Compute = Callable[[pa.RecordBatch, Texts], Sequence[pa.Array]]
T = TypeVar("T")

BATCH_ROWS = 500
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value``, and return the function by which tasks get it.

    Its class travels with it, so executors need not have this package. A Python worker unpacks
    it once and keeps it, with whatever it remembers, for later tasks.
    """
    held = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get() -> T:
        if "packed" in held.value:
            held.value["value"] = cloudpickle.loads(held.value.pop("packed"))
        return held.value["value"]

    return get


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keep_batches_small(spark: SparkSession) -> None:
    """Pass texts to Python in batches of ``BATCH_ROWS``, unless the session has its own number of rows.

    Spark's default of 10,000 rows suits numbers. As many long texts take hundreds of megabytes, both
    in an executor's JVM and in its Python workers.
    """
    if spark.conf.get(_BATCH_SETTING) == "10000":
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def add_from_text(df: DataFrame, text: str, fields: str, compute: Compute) -> DataFrame:
    """All columns of ``df`` and those that ``compute`` derives from its ``text`` column.

    ``fields`` declares the new columns. ``compute`` gets some rows and their texts' bytes and
    returns an array for each new column. Memory is bounded by the longest document.
    """
    keep_batches_small(df.sparkSession)
    schema = StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
    at, names = df.columns.index(text), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(at)):
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part, texts)], names)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = f"{new_workspace(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
