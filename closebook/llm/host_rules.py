"""Quality rules on documents, extended by what their host is like.

Each text is measured (words, symbols, repeated lines and repeated word runs) and fails the
base rules if it is short or repetitive. Failures are then counted per host. A host with few
documents says little about itself, so its failure rate is shrunk towards that of all hosts
with a beta prior estimated from them. Documents of a host whose rate is credibly above the
limit are rejected with it.

A missing text has no words. A missing host is a host of its own. Repeated rows are judged
and counted one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, stored
from closebook.llm.words import CHARACTERS, SPACED_WORDS, Texts, find_words, mix

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _in_document(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one document."""
    return mix(hashes + mix(doc.astype(np.uint64) + np.uint64(1)))


def measure(texts: Texts) -> list[np.ndarray]:
    """Per document, the five counts of ``MEASURES``."""
    words, size = find_words(texts, SPACED_WORDS), len(texts)
    inside = SPACED_WORDS[texts.data]

    starts = np.zeros(len(texts.data) + 1, bool)
    starts[1:] = texts.data == 0x0A
    starts[texts.bounds] = True
    starts = np.flatnonzero(starts[:-1])
    worded = np.add.reduceat(inside, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    lines = texts.hash_parts(starts, texts.data != 0x0A, fold_case=False)[worded]
    line_doc = (np.searchsorted(texts.bounds, starts, side="right") - 1)[worded]
    _, first_lines = np.unique(_in_document(lines, line_doc), return_index=True)

    first, windows = words.windows(3)
    _, which, times = np.unique(_in_document(windows, words.doc[first]), return_inverse=True, return_counts=True)
    twice = first[times[which] > 1]
    repeated = np.zeros(len(words.doc), bool)
    for k in range(3):
        repeated[twice + k] = True

    return [
        np.bincount(words.doc, minlength=size),
        texts.count(inside & CHARACTERS[texts.data]),
        texts.count(_SYMBOLS[texts.data]),
        np.bincount(line_doc, minlength=size) - np.bincount(line_doc[first_lines], minlength=size),
        np.bincount(words.doc[repeated], minlength=size),
    ]


def base_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures and ``base_failed``; replaces the text."""
    measured = add_from_text(docs, text, MEASURES, lambda _, texts: [pa.array(x, pa.int64()) for x in measure(texts)])
    repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    return measured.drop(text).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)


def host_verdicts(judged: DataFrame, host: str = "host", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, and whether it is rejected.

    The prior's mean and strength are the moments of the hosts' own rates. A host is rejected
    when its rate less two posterior standard deviations exceeds ``max_rate``.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    # Variance between hosts beyond what binomial sampling alone would give.
    prior = hosts.agg(
        F.avg(rate).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("documents")).alias("per_document"),
    )
    binomial = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - binomial * F.col("per_document"), binomial * 1e-3, F.lit(1e-9))
    strength = F.greatest(binomial / between - 1, F.lit(1.0))
    prior = prior.select(F.greatest(F.col("mean") * strength, F.lit(1e-3)).alias("alpha"),
                         F.greatest((1 - F.col("mean")) * strength, F.lit(1e-3)).alias("beta"))
    weight = F.col("documents") + F.col("alpha") + F.col("beta")
    shrunk = (F.col("failures") + F.col("alpha")) / weight
    deviation = F.sqrt(shrunk * (1 - shrunk) / (weight + 1))
    return (hosts.crossJoin(F.broadcast(prior))  # the prior is one row
            .select(host, "documents", "failures", shrunk.alias("failure_rate"),
                    (shrunk - 2 * deviation > max_rate).alias("host_rejected")))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdicts per document: kept if it passes the base rules and its host is accepted."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(host).alias("host"))
    judged = stored(base_rules(own), "document-measures")
    # Stored, so that the join sees how small it is and can split a large host's documents.
    hosts = stored(host_verdicts(judged), "host-verdicts").withColumnRenamed("host", "judged_host")
    return (judged.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "host", "failure_rate"))
