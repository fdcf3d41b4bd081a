"""How many tokens a corpus gives at every context limit.

The exact histogram of encoded lengths is small: documents of d different lengths hold at
least d^2/2 tokens. Sums over it from the longest length down answer, for every limit at
once, how many documents are longer and how many tokens remain if each is cut there.

A missing text has length zero. Repeated rows count one by one. An empty table has no lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, shared, stored
from closebook.llm.encoders import WordEncoder

#: Usual context limits of models: powers of two from 512 to 1,048,576.
USUAL_LIMITS = tuple(1 << i for i in range(9, 21))
# Lengths whose running sums one task computes.
_STEP = 4096


def encoded_lengths(docs: DataFrame, encoder: WordEncoder, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text."""
    own_encoder = shared(docs.sparkSession, encoder)

    def count(rows: pa.RecordBatch, _) -> list[pa.Array]:
        return [pa.array([len(own_encoder().encode(x or "")) // 4 for x in rows.column(text).to_pylist()], pa.int64())]

    return add_from_text(docs, text, "n_tokens long", count).drop(text)


def histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """``n_tokens, documents``: one row per length."""
    return lengths.groupBy(F.col(length).alias("n_tokens")).agg(F.count("*").alias("documents"))


def with_limits(lengths: DataFrame, limits: Sequence[int]) -> DataFrame:
    """A histogram with a row for each of ``limits`` too, of no documents where none has that length."""
    asked = lengths.sparkSession.createDataFrame([(n, 0) for n in limits], "n_tokens long, documents long")
    return lengths.select("n_tokens", "documents").union(asked).groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each length in a histogram means as a context limit.

    Besides ``n_tokens`` and ``documents``: ``longer_documents``, ``longer_tokens`` (all tokens
    of the longer ones), ``kept_tokens`` (the corpus cut to this limit), and ``quantile``, the
    share of documents that are not longer, which is missing if there are none at all.
    """
    band = F.floor(F.col("n_tokens") / _STEP)
    rows = lengths.select("*", band.alias("band"), (F.col("n_tokens") * F.col("documents")).alias("tokens"))
    bands = rows.groupBy("band").agg(F.sum("documents").alias("band_documents"), F.sum("tokens").alias("band_tokens"))
    # One row for each _STEP lengths.
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bands = bands.select(
        "band",
        F.coalesce(F.sum("band_documents").over(above), F.lit(0)).alias("above_documents"),
        F.coalesce(F.sum("band_tokens").over(above), F.lit(0)).alias("above_tokens"),
        F.sum("band_documents").over(everything).alias("all_documents"),
        F.sum("band_tokens").over(everything).alias("all_tokens"))
    within = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("above_documents") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.col("above_tokens") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    return (rows.join(bands, "band")
            .withColumns({"longer_documents": longer, "longer_tokens": longer_tokens})
            .select("n_tokens", "documents", "longer_documents", "longer_tokens",
                    (F.col("all_tokens") - F.col("longer_tokens")
                     + F.col("longer_documents") * F.col("n_tokens")).alias("kept_tokens"),
                    (1 - F.try_divide("longer_documents", "all_documents")).alias("quantile")))


def length_at(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def corpus_histogram(docs: DataFrame, encoder: WordEncoder, text: str = "text", limits: Sequence[int] = ()) -> DataFrame:
    """``context_limits`` of a corpus, whose texts are encoded once, for its lengths and for ``limits``."""
    lengths = histogram(encoded_lengths(docs.select(text), encoder, text))
    return context_limits(stored(with_limits(lengths, limits) if limits else lengths, "length-histogram"))
