"""Versioned table folders written from ``foreachBatch``.

Each micro-batch writes a whole new version under ``<root>/version=<batch_id>``; a replay
of the same batch after a restart overwrites that same folder, so output is idempotent.
Readers take the newest version, and a batch reads the newest version before its own,
so a half-written version from a failed attempt is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a version, then note that it is complete: an empty one leaves no rows to find it by."""
    root = root.rstrip("/")
    df.write.mode("overwrite").parquet(f"{root}/version={int(version)}")
    df.sparkSession.range(1).write.mode("overwrite").parquet(f"{root}-complete/version={int(version)}")


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest version (optionally the newest one below ``before``), or None."""
    try:
        versions = spark.read.parquet(f"{root.rstrip('/')}-complete")
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/version={newest}")


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path`` (a file or a folder), as file stream sources need."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"
