"""Choice of documents that resemble a target corpus, by importance resampling.

Two generative models, of target texts and of all texts, count hashed words and word pairs.
A document's log weight is the mean log ratio of its n-grams' probabilities under the two, so
length does not decide; short texts are drawn towards zero, where they are kept. Adding Gumbel
noise and taking the k greatest keys draws k documents without replacement, in proportion to
their weights.

k follows from labelled target texts that the model has not seen: it is the number of documents
at least as likely as all but ``TARGET_LOSS`` of them, or with no n-gram that speaks against them.
Without labels every document is kept.

A missing or empty text has weight zero. Repeated rows get equal keys and stay or go together,
as do ties at the k-th key. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, fresh_name, stored
from closebook.llm.words import SPACED_WORDS, Texts, find_words, slices

BUCKETS = 1 << 18
# Labelled target texts used at most; half of them fit the model and half set k.
LABELLED_TEXTS = 20_000
TARGET_LOSS = 0.002
# Scale of the noise against log weights: that of the summed log weight of a text of 500 n-grams.
TEMPERATURE = 1 / 500
SHORT_TEXT = 20


def _ngrams(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of every word and word pair."""
    words = find_words(texts, SPACED_WORDS)
    first, pairs = words.windows(2)
    hashes = np.concatenate((words.hash, pairs)) % np.uint64(buckets)
    return np.concatenate((words.doc, words.doc[first])), hashes.astype(np.int64)


def ngram_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences in the whole table of the n-grams of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                total += np.bincount(_ngrams(texts, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability under the target model over that under the raw one.

    The target model starts from the raw one, so n-grams that it has not seen count against a
    text only as far as the target texts are many enough to have shown them.
    """
    prior, strength = raw / max(raw.sum(), 1), len(raw) / 4
    posterior = (target + strength * prior) / (target.sum() + strength)
    return np.log(np.divide(posterior, prior, out=np.ones(len(raw)), where=prior > 0))


def add_log_weight(docs: DataFrame, ratios: np.ndarray, name: str = "log_weight", text: str = "text") -> DataFrame:
    """``docs`` with the log weight of each text."""
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(_, texts: Texts) -> list[pa.Array]:
        doc, bucket = _ngrams(texts, len(model.value))
        total = np.bincount(doc, weights=model.value[bucket], minlength=len(texts))
        return [pa.array(total / (np.bincount(doc, minlength=len(texts)) + SHORT_TEXT))]

    return add_from_text(docs, text, f"{name} double", weigh)


def sample_key(log_weight: str, doc_id: str, seed: int = 0) -> F.Column:
    """Log weight with Gumbel noise, which depends only on the document's id and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return F.col(log_weight) / TEMPERATURE - F.log(-F.log(uniform))


def kth_greatest(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The k-th greatest of a column of numbers, found by narrowing histograms instead of sorting."""
    name = values.columns[0]
    low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if k >= n:
        return float("-inf")
    while n > few and low < high:
        step = (high - low) / 1000
        bins = values.where(F.col(name).between(low, high)).groupBy(F.floor((F.col(name) - low) / step).alias("bin")).agg(
            F.min(name).alias("low"), F.max(name).alias("high"), F.count("*").alias("n"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if k <= row.n:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            break
        low, high, n = row.low, row.high, row.n
    rows = values.where(F.col(name).between(low, high)).groupBy(name).count().orderBy(F.desc(name))
    for value, times in rows.toLocalIterator():
        k -= times
        if k <= 0:
            return value
    return low


@dataclass
class Resampler:
    """A fitted choice: the models' log ratios and the least key that is kept."""

    ratios: np.ndarray
    least_key: float

    def judge(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``docs`` with ``log_weight``, ``sample_key`` and ``kept``."""
        return (add_log_weight(docs, self.ratios, text=text)
                .withColumn("sample_key", sample_key("log_weight", doc_id))
                .withColumn("kept", F.col("sample_key") >= self.least_key))

    def select(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """The rows of ``docs`` that are kept, with their own columns."""
        name = fresh_name(docs, "log_weight")
        return add_log_weight(docs, self.ratios, name, text).where(sample_key(name, doc_id) >= self.least_key).drop(name)


def fit_resampler(docs: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Resampler:
    """Fit both models on ``docs`` and choose k; ``target_ids`` holds ids of known target texts."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    chosen = (target_ids.toDF("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
              .withColumn("fit", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0))
    chosen = stored(chosen, "target-ids")
    known = docs.join(F.broadcast(chosen), "doc_id")  # at most LABELLED_TEXTS ids
    ratios = log_ratios(ngram_counts(known.where("fit")), ngram_counts(docs))
    weights = stored(add_log_weight(docs, ratios).drop("text"), "log-weights")
    unseen = weights.join(F.broadcast(chosen.where("NOT fit")), "doc_id")
    limit = unseen.agg(F.percentile("log_weight", F.lit(TARGET_LOSS))).first()[0]
    if limit is None:
        return Resampler(ratios, float("-inf"))
    k = weights.where(F.col("log_weight") >= min(limit, 0.0)).count()
    return Resampler(ratios, kth_greatest(weights.select(sample_key("log_weight", "doc_id").alias("key")), k))
