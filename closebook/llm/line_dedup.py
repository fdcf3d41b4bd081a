"""Removal of lines that many documents share, such as menus, notices and boilerplate.

Lines are compared without outer white space and with A-Z in lower case. A line found in
``min_documents`` documents or more is dropped everywhere, however often it occurs in one
document; the other lines keep their order. Documents are rows: repeated rows count one by
one. A missing or empty text is one empty line, and empty lines are never dropped.

Everything runs as Spark expressions. Only 64-bit line hashes are shuffled to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import fresh_name, stored

MIN_DOCUMENTS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> F.Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_hashes(text: str) -> F.Column:
    """Hash of each normalised line, null for lines without a character."""
    folded = F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), "\n", -1)
    blank = F.lit(" \t\n\x0b\x0c\r")

    def key(line):
        stripped = F.btrim(line, blank)
        return F.when(stripped != "", F.xxhash64(stripped))

    return F.transform(folded, key)


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, and the columns ``n_lines`` and ``n_dropped``."""
    # Rows with equal id and text have the same lines, so they can share one entry.
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text"))
    hashed = stored(docs.select(key.alias("document"), _line_hashes(text).alias("lines")), "line-hashes")
    common = (hashed.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
              .groupBy("line").count().where(F.col("count") >= min_documents).select("line"))
    # Stored, so that the join can split a line that a large part of the documents share.
    common = stored(common, "common-lines")
    dropped = (hashed.select("document", F.posexplode("lines").alias("position", "line"))
               .join(common, "line", "left_semi")
               .groupBy("document").agg(F.collect_set("position").alias("dropped")))

    mark, gone_at, parts = (fresh_name(docs, x) for x in ("document", "dropped", "lines"))
    marked = (docs.withColumn(mark, key)
              .join(dropped.toDF(mark, gone_at), mark, "left").drop(mark)
              .withColumn(parts, _lines(text)))
    gone = F.coalesce(F.col(gone_at), F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
    cut = F.array_join(F.transform(kept, lambda i: F.get(F.col(parts), i)), "\n")
    return marked.withColumns({
        "n_lines": F.size(parts).cast("long"),
        "n_dropped": F.size(gone).cast("long"),
        text: F.when(F.size(gone) > 0, cut).otherwise(F.col(text)),
    }).drop(parts, gone_at)
