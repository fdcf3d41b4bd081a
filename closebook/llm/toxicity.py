"""Toxic documents, found by their most toxic words.

Labelled texts show in how many toxic and how many clean documents each hashed word and each
beginning of a word occurs, and how often it does so in one document. Beginnings stand for insults
that take many endings; one is a chance find in a text, several are not. A document is judged by
the mean log odds of its ``STRONGEST`` most toxic features, so a few insults count as much in a long
text as in a short one. Features that no labelled text holds have odds of one, and rare ones are
drawn towards it.

The limit follows from the labelled clean texts: each is judged by a model of the other parts of the
labelled texts, and all but ``CLEAN_LOSS`` of them pass. Without toxic or without clean labels every
document passes, as does a missing or empty text. Repeated rows are judged alike. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, fresh_name, stored
from closebook.llm.words import ALNUM_WORDS, Texts, find_words, slices

BUCKETS = 1 << 19
# Labelled texts used at most, and the parts they are dealt into to find the limit.
LABELLED_TEXTS = 20_000
PARTS = 5
CLEAN_LOSS = 0.005
STRONGEST = 3
# Weight of the overall share of toxic texts, in documents.
PRIOR = 1
# Letters of the beginnings of words.
BEGINNINGS = (4, 5, 6, 7)
# A feature found so many times in a document is a feature of its own.
TIMES = (1, 2, 4, 8)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of every different feature."""
    words = find_words(texts, ALNUM_WORDS, fold_case=True)
    docs, hashes = [words.doc], [words.hash]
    for letters in BEGINNINGS:
        longer, begins = words.beginnings(texts, letters)
        docs.append(words.doc[longer])
        hashes.append(begins)
    keys = np.concatenate(docs).astype(np.int64) * BUCKETS + (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)
    both, times = np.unique(keys, return_counts=True)
    doc, bucket = np.divmod(both, BUCKETS)
    often = [times >= least for least in TIMES]
    return (np.concatenate([doc[x] for x in often]),
            np.concatenate([(bucket[x] * (2 * i + 1) + i) % BUCKETS for i, x in enumerate(often)]))


def _counts(known: DataFrame) -> np.ndarray:
    """Clean and toxic documents with each feature, by part, from columns ``text, toxic, part``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PARTS * 2 * BUCKETS, np.int32)
        for batch in batches:
            group = batch.column(2).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, texts in slices(batch.column(0)):
                doc, bucket = _features(texts)
                at, n = np.unique(group[row + doc] * BUCKETS + bucket, return_counts=True)
                total[at] += n.astype(np.int32)
        used = np.flatnonzero(total)
        for at in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64))], ["feature", "n"])

    found = (known.select("text", "toxic", "part").mapInArrow(count, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())  # at most PARTS * 2 * BUCKETS rows
    total = np.zeros(PARTS * 2 * BUCKETS)
    total[found["feature"].to_numpy()] = found["n"].to_numpy()
    return total.reshape(PARTS, 2, BUCKETS)


def _log_odds(documents: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log odds of each feature against those of all texts, from numbers of clean and of toxic ones."""
    if not documents.all():
        return np.zeros(BUCKETS)
    clean, toxic = documents / documents.sum()
    return np.log((counts[1] + PRIOR * toxic) / (counts[0] + PRIOR * clean)) - np.log(toxic / clean)


def add_toxicity(docs: DataFrame, log_odds: np.ndarray, name: str = "toxicity", text: str = "text") -> DataFrame:
    """``docs`` with the mean log odds of each text's most toxic features; absent ones count as zero."""
    model = docs.sparkSession.sparkContext.broadcast(log_odds.astype(np.float32))

    def weigh(_, texts: Texts) -> list[pa.Array]:
        doc, bucket = _features(texts)
        odds = model.value[bucket].astype(np.float64)
        doc, odds = doc[odds > 0], odds[odds > 0]
        order = np.lexsort((-odds, doc))
        doc, odds = doc[order], odds[order]
        top = np.arange(len(doc)) - np.searchsorted(doc, doc) < STRONGEST
        return [pa.array(np.bincount(doc[top], weights=odds[top], minlength=len(texts)) / STRONGEST)]

    return add_from_text(docs, text, f"{name} double", weigh)


@dataclass
class ToxicityFilter:
    """The fitted log odds and the greatest toxicity that passes."""

    log_odds: np.ndarray
    limit: float

    def judge(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``toxicity`` and ``toxic``."""
        return add_toxicity(docs, self.log_odds, text=text).withColumn("toxic", F.col("toxicity") > self.limit)

    def select(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The rows of ``docs`` that are not toxic, with their own columns."""
        name = fresh_name(docs, "toxicity")
        return add_toxicity(docs, self.log_odds, name, text).where(F.col(name) <= self.limit).drop(name)


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicityFilter:
    """Fit on the documents that ``labels`` (an id, and 1 for toxic or 0 for clean) names."""
    chosen = (labels.toDF("doc_id", "toxic").where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
              .withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(PARTS))))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = stored(docs.join(F.broadcast(chosen), "doc_id"), "labelled-texts")  # at most LABELLED_TEXTS ids
    counts, documents = _counts(known), np.zeros((PARTS, 2))
    for row in known.groupBy("part", F.col("toxic").cast("int").alias("toxic")).count().collect():
        documents[row.part, row.toxic] = row["count"]
    log_odds = _log_odds(documents.sum(axis=0), counts.sum(axis=0))
    if not log_odds.any():
        return ToxicityFilter(log_odds, float("inf"))
    unseen = [add_toxicity(known.where((F.col("part") == part) & ~F.col("toxic")),
                           _log_odds(documents.sum(axis=0) - documents[part], counts.sum(axis=0) - counts[part])).select("toxicity")
              for part in range(PARTS)]
    limit = reduce(DataFrame.unionAll, unseen).agg(F.percentile("toxicity", F.lit(1 - CLEAN_LOSS))).first()[0]
    return ToxicityFilter(log_odds, limit)
