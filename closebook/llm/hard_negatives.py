"""Hard negatives: rows of other labels that are almost as close to an anchor as its own kind.

An anchor's positives are the rows of its label with the greatest inner product. For each positive,
the hardest negatives are those rows of other labels whose score lies in a window below that of the
positive. Both are exact searches for the greatest products within a window of scores:

1. Rows are dealt into buckets of similar vector length. In a bucket, each coordinate has a list of
   its rows sorted by value (of vectors scaled to length one).
2. The lowest score of interest and the greatest length in the bucket bound the angle between an
   anchor and a match. This leaves a range of feasible values for each coordinate. The ranges of the
   anchor's largest coordinates are cut from the sorted lists, and only rows in all of them are
   candidates. A bucket whose vectors are too short is skipped.
3. The inner products of the candidates are computed, so the result doesn't depend on steps 1 and 2.

The search runs on the first bucket alone before it runs on all, as what it finds there raises the
lowest score of interest. Tasks hold one bucket and a block of anchors.

Rows with a missing label or vector, or with a missing or non-finite component take no part. Missing
trailing components count as zero. Rows with equal ids are one row. Equal scores are ordered by id.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.columns import stored

BUCKET_ROWS = 8_000
BLOCK_ANCHORS = 2_000
# Coordinates of an anchor whose feasible ranges are intersected.
FOCUS = 4
# A range that leaves a larger share of the rows is not looked at.
WORTHWHILE = 0.5
_MAX = (1 << 63) - 1


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, each component x as floor(scale * x)."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(label).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector"))


def _buckets(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``bucket``: long vectors first, and no more than about BUCKET_ROWS rows in each."""
    squares = F.expr("aggregate(vector, 0D, (total, x) -> total + CAST(x AS double) * x)")
    rows = rows.withColumn("band", F.floor(4 * F.log2(1 + squares)).cast("int"))
    pieces = F.ceil(F.count("*") / BUCKET_ROWS).cast("int")
    bands = rows.groupBy("band").agg(pieces.alias("pieces"))
    # There is one row for each band of lengths that floating-point numbers can have, at most.
    bands = bands.withColumn("first", F.coalesce(F.sum("pieces").over(
        Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return rows.join(bands, "band").select(
        "vec_id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "pieces")).cast("int").alias("bucket"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


class CoordinateLists:
    """The vectors of a bucket, and its rows in the order of each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self.longest = lengths.max()
        self.floats = vectors.astype(float)
        unit = vectors / np.maximum(lengths, 1)[:, None]
        self.rows = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.rows, axis=0)

    def candidates(self, anchor: np.ndarray, least: int) -> np.ndarray:
        """Rows that may have an inner product of ``least`` or more with ``anchor``."""
        everything = np.arange(len(self.vectors))
        length = np.linalg.norm(anchor.astype(float))
        if least <= 0:
            return everything
        if least > length * self.longest * (1 + 1e-9):
            return everything[:0]
        angle = np.arccos(min(1, least / (length * self.longest)))
        seen, lists = np.zeros(len(self.vectors), np.int8), 0
        for at in np.argsort(-np.abs(anchor))[:FOCUS]:
            own = np.arccos(np.clip(anchor[at] / length, -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0, own - angle)) + 1e-9
            start, stop = np.searchsorted(self.values[:, at], low), np.searchsorted(self.values[:, at], high, side="right")
            if stop - start < len(everything) * WORTHWHILE:
                seen[self.rows[start:stop, at]] += 1
                lists += 1
        return np.flatnonzero(seen == lists) if lists else everything

    def products(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products of the given rows with ``anchor``."""
        if np.linalg.norm(anchor.astype(float)) * self.longest >= 1 << 53:  # beyond the whole numbers that floats hold
            return self.vectors[rows] @ anchor
        anchor = anchor.astype(float)
        many = len(rows) > len(self.floats) * WORTHWHILE / 2
        return ((self.floats @ anchor)[rows] if many else self.floats[rows] @ anchor).astype(np.int64)


def _search_bucket(count: int, same_label: bool):
    """A function that finds the best ``count`` rows of a bucket for each ask."""
    def search(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(rows) and len(asks):
            rows = rows.drop_duplicates("vec_id").sort_values("vec_id")
            width = max(rows.vector.map(len).max(), asks.vector.map(len).max())
            ids, labels, index = rows.vec_id.to_numpy(), rows.label.to_numpy(), CoordinateLists(_matrix(rows.vector, width))
            for anchor_id, own in asks.groupby("anchor_id"):
                anchor = _matrix(own.vector.iloc[:1], width)[0]
                near = index.candidates(anchor, own.low.min())
                near = near[((labels[near] == own.label.iloc[0]) == same_label) & (ids[near] != anchor_id)]
                scores = index.products(near, anchor)
                for ask, low, high in zip(own.ask, own.low, own.high):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    best = inside[np.argsort(-scores[inside], kind="stable")[:count]]  # rows are in order of their ids
                    found.append((np.full(len(best), anchor_id), np.full(len(best), ask), ids[near[best]], scores[best]))
        return pd.DataFrame(dict(zip(("anchor_id", "ask", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def _search(rows: DataFrame, asks: DataFrame, buckets: int, count: int, same_label: bool) -> DataFrame:
    """``anchor_id, ask, vec_id, score, rank``: the ``count`` best rows for each of ``asks``.

    An ask has ``anchor_id, ask, label, vector`` and the range of scores ``low`` to ``high``.
    """
    blocks = 1 + asks.select("anchor_id").distinct().count() // BLOCK_ANCHORS
    dealt = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (asks.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
             .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    found = (dealt.groupBy("bucket", "block").cogroup(asked.groupBy("bucket", "block"))
             .applyInPandas(_search_bucket(count, same_label), "anchor_id long, ask long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def _best(rows: DataFrame, asks: DataFrame, count: int, same_label: bool) -> DataFrame:
    """As :func:`_search`, after a search of the first bucket that raises each ask's lowest score."""
    buckets = 1 + (rows.agg(F.max("bucket")).first()[0] or 0)
    if buckets > 1:
        first = stored(_search(rows.where("bucket = 0"), asks, 1, count, same_label), "first-bucket")
        known = first.where(F.col("rank") == count).select("anchor_id", "ask", "score")
        asks = stored(asks.join(known, ["anchor_id", "ask"], "left")
                      .withColumn("low", F.greatest("low", "score")).drop("score"), "raised-asks")
    return _search(rows, asks, buckets, count, same_label)


def hard_negatives(rows: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` come from :func:`whole_vectors`; ``anchor_ids`` names those that are anchors. A negative
    scores between the two percentages of its positive's score.
    """
    rows = stored(_buckets(rows), "vector-buckets")
    anchors = (rows.join(anchor_ids.toDF("vec_id").distinct(), "vec_id").dropDuplicates(["vec_id"])
               .select(F.col("vec_id").alias("anchor_id"), "label", "vector"))
    asks = stored(anchors.selectExpr("*", "0L AS ask", f"{-_MAX} AS low", f"{_MAX} AS high"), "positive-asks")
    near = stored(_best(rows, asks, positives, same_label=True), "positives")
    low, high = window
    pairs = near.select("anchor_id", F.col("vec_id").alias("ask"), F.col("score").alias("positive_score"),
                        # Rounded up and down, in whole numbers.
                        F.expr(f"({low} * score + pmod(-{low} * score, 100)) div 100").alias("low"),
                        F.expr(f"({high} * score - pmod({high} * score, 100)) div 100").alias("high"))
    asks = stored(pairs.where("low <= high").join(asks.select("anchor_id", "label", "vector"), "anchor_id"), "negative-asks")
    hard = _best(rows, asks.drop("positive_score"), negatives, same_label=False)
    return (hard.join(asks.select("anchor_id", "ask", "positive_score"), ["anchor_id", "ask"])
            .select("anchor_id", F.col("ask").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
