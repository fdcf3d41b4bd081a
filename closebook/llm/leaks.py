"""Benchmark passages in training text.

Benchmark items are cut into windows of ``WINDOW`` words; an item with fewer words is one
window. The windows' hashes are broadcast, and every document is scanned for them once. What the
scan finds is then joined with the windows themselves, and counts only if the words are equal.
Documents without a known hash, nearly all of them, take no part in that join. Words are letters
and digits, with A-Z in lower case, so punctuation and spacing make no difference.

The broadcast is bounded: a benchmark of more than ``BROADCAST_WINDOWS`` windows is split by
hash, and the documents are scanned once for each part. A missing text has no words, and an
item without words is never found. Copies of a text share their findings. Empty tables give no hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, fresh_name, shared, stored
from closebook.llm.words import ALNUM_WORDS, Texts, Words, find_words, slices

WINDOW = 10
BROADCAST_WINDOWS = 500_000


def _spelled(texts: Texts, words: Words, first: int, size: int) -> bytes:
    """The words from ``first`` on, in lower case and joined by single spaces."""
    return b" ".join(texts.data[a:b].tobytes().lower()
                     for a, b in zip(words.start[first:first + size], words.end[first:first + size]))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``item, size, hash, spelled`` for each window of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for row, texts in slices(batch.column(1)):
                words, found = find_words(texts, ALNUM_WORDS, fold_case=True), []
                counts = np.bincount(words.doc, minlength=len(texts))
                for size in range(1, window + 1):
                    for first, value in zip(*words.windows(size)):
                        doc = words.doc[first]
                        if size == min(window, counts[doc]):
                            found.append((items[row + doc], size, int(value.view(np.int64)),
                                          _spelled(texts, words, int(first), size)))
                columns = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.string(), pa.int32(), pa.int64(), pa.binary()))], ["item", "size", "hash", "spelled"])

    own = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text))
    return own.mapInArrow(run, "item string, size int, hash long, spelled binary")


def _find(known: dict[int, np.ndarray], texts: Texts, words: Words) -> Iterator[tuple[int, int, int, bytes]]:
    """First word, number of words, hash and spelling of each run of words whose hash is known."""
    for size, hashes in known.items():
        low = np.zeros(1 << 16, bool)  # most words are settled by 16 bits
        low[hashes & 0xFFFF] = True
        first, own = words.windows(size)
        maybe = np.flatnonzero(low[(own & np.uint64(0xFFFF)).astype(np.int64)])
        own = own[maybe].view(np.int64)
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        for k in np.flatnonzero(hashes[at] == own):
            start = int(first[maybe[k]])
            yield start, size, int(own[k]), _spelled(texts, words, start, size)


def mark_leaks(docs: DataFrame, windows: DataFrame, text: str = "text", broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (numbers of the words within a benchmark window) and ``items``.

    ``windows`` comes from ``benchmark_windows`` and is read several times. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    docs = docs.drop("n_words", "hits", "items")
    columns, spots = docs.columns, []
    hashes = stored(windows.select("size", "hash").distinct(), "window-hashes")
    parts = max(1, math.ceil(hashes.count() / broadcast_windows))
    for part in range(parts):
        rows = hashes.where(F.pmod("hash", F.lit(parts)) == part).toPandas()
        known = {int(size): np.sort(own.to_numpy(np.int64)) for size, own in rows.groupby("size")["hash"]}
        spots.append(fresh_name(docs, "spots"))
        # Once a part's scan is written, its broadcast is no longer needed.
        docs = stored(_scan(docs.drop("n_words"), text, spots[-1], shared(docs.sparkSession, known)), "leak-spots")

    found, key = fresh_name(docs, "found"), fresh_name(docs, "digest")
    docs = docs.withColumn(found, F.concat(*spots)).drop(*spots)
    clean = docs.where(F.size(found) == 0).select(
        *columns, "n_words", F.expr("CAST(array() AS array<int>) AS hits"), F.expr("CAST(array() AS array<string>) AS items"))
    suspect = docs.where(F.size(found) > 0).withColumn(key, F.sha2(F.col(text).cast("binary"), 256))
    leaks = stored(_verified(suspect.select(F.col(key).alias("digest"), F.col(found).alias("spots")), windows), "leaks")
    judged = suspect.join(leaks.withColumnRenamed("digest", key), key, "left")
    return clean.unionByName(judged.select(*columns, "n_words", *(F.coalesce(c, F.array()).alias(c) for c in ("hits", "items"))))


def _scan(docs: DataFrame, text: str, spots: str, known) -> DataFrame:
    """Add ``n_words``, and for each different run of words with a known hash where it begins."""
    def scan(_, texts: Texts) -> list[pa.Array]:
        words = find_words(texts, ALNUM_WORDS, fold_case=True)
        counts = np.bincount(words.doc, minlength=len(texts))
        begins = np.concatenate(([0], np.cumsum(counts)))
        runs: list[dict[tuple[int, int, bytes], list[int]]] = [{} for _ in counts]
        for first, *run in _find(known(), texts, words):
            doc = words.doc[first]
            runs[doc].setdefault(tuple(run), []).append(int(first - begins[doc]))
        found = [[{"size": size, "hash": value, "spelled": spelled, "firsts": firsts}
                  for (size, value, spelled), firsts in own.items()] for own in runs]
        return [pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.struct(
            {"size": pa.int32(), "hash": pa.int64(), "spelled": pa.binary(), "firsts": pa.list_(pa.int32())})))]

    return add_from_text(
        docs, text, f"n_words long, {spots} array<struct<size: int, hash: long, spelled: binary, firsts: array<int>>>", scan)


def _verified(suspects: DataFrame, windows: DataFrame) -> DataFrame:
    """``digest, hits, items`` of the texts in which a window occurs word for word."""
    known = windows.groupBy("size", "hash", "spelled").agg(F.collect_set("item").alias("items"))
    runs = suspects.groupBy("digest").agg(F.any_value("spots").alias("spots")).selectExpr("digest", "inline(spots)")
    hits = F.expr("flatten(transform(firsts, i -> sequence(i, i + size - 1)))")
    return (runs.join(known, ["size", "hash", "spelled"]).groupBy("digest")
            .agg(*(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(name)
                   for c, name in ((hits, "hits"), (F.col("items"), "items")))))


def cut_leaks(marked: DataFrame, text: str = "text") -> DataFrame:
    """Cut the hit words, and what stands between them, from the texts of ``mark_leaks``."""
    def cut(rows: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        words, out = find_words(texts, ALNUM_WORDS), []
        begins = np.searchsorted(words.doc, np.arange(len(texts)))
        for doc, (hits, before) in enumerate(zip(rows.column("hits").to_pylist(), rows.column(text).to_pylist())):
            if not hits:
                out.append(before)
                continue
            at, pieces = int(texts.bounds[doc]), []
            for run in np.split(np.array(hits), np.flatnonzero(np.diff(hits) > 1) + 1):
                pieces.append(texts.data[at:words.start[begins[doc] + run[0]]].tobytes())
                at = int(words.end[begins[doc] + run[-1]])
            pieces.append(texts.data[at:texts.bounds[doc + 1]].tobytes())
            out.append(b"".join(pieces).decode())
        return [pa.array(out, pa.string())]

    name = fresh_name(marked, "cut")
    cleaned = add_from_text(marked, text, f"{name} string", cut)
    return cleaned.withColumn(text, F.col(name)).drop(name)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``mark_leaks`` for a benchmark table."""
    return mark_leaks(docs, stored(benchmark_windows(benchmark, item_id, item_text, window), "benchmark-windows"), text)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns."""
    plain = [f"c{i}" for i in range(len(docs.columns))]  # no name of theirs can clash with a new one
    clean = find_leaks(docs.toDF(*plain), benchmark, plain[docs.columns.index(text)]).where(F.size("hits") == 0)
    return clean.select(plain).toDF(*docs.columns)
