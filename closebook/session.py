"""Session-level helpers: shared storage for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and checkpoints go here, never to a machine-local folder, so that a
    lost executor's output can be recomputed or re-read by any other executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job that writes tables."""
    return f"{shared_root(spark)}/closebook/{label}-{uuid.uuid4().hex[:12]}"


def spread_for_write(df: DataFrame, keys: list[str]) -> DataFrame:
    """Gather the rows of each ``keys`` value for writing, and split values with very many rows.

    Spark chooses the tasks from measured sizes, so files are neither tiny nor written by one task.
    """
    return df.hint("rebalance", *keys)


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder as a table and return a plan that reads the columns it needs from there."""
    path = f"{new_workspace(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
