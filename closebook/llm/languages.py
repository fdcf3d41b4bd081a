"""Language of a text: first its language family, then one of the family's languages.

Languages of different families are easy to tell apart, while related ones share most of their
letters and many words. A linear support vector machine for each family separates it from the
others. Within a family, one for each two languages separates just these two, and the language that
wins most of its duels is predicted.

Features are the shares of hashed words and of hashed runs of three characters in the whole text.
All machines are fitted at the same time, each in a task of its own, on at most ``LEARNED_TEXTS``
texts of each language.

A missing text, and one without letters, has the language ``und`` and a score of 0, as has every
text if no language was learned. Repeated rows are judged alike. An empty table gives an empty
result. Columns that have the names of the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, stored
from closebook.llm.words import Texts, find_words

# Languages by family (ISO 639-1 codes). Any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "semitic": ["am", "ar", "he", "mt"],
    "austronesian": ["id", "jv", "mg", "ms", "tl"],
}
BUCKETS = 1 << 13
LEARNED_TEXTS = 500
UNKNOWN = "und"
# Passes over the texts of a machine, and the greatest weight of one text.
PASSES, COST = 20, 10.0

_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 0x80) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
# Letters in lower case, and one sign for everything else.
_SIGNS = np.where(_LETTERS, np.where(_BYTES < 0x80, _BYTES | 0x20, _BYTES), 0).astype(np.uint32)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of each word, and of each run of three bytes that holds at least two letters."""
    words = find_words(texts, _LETTERS, fold_case=True)
    signs = _SIGNS[texts.data]
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    runs = signs[:-2] << np.uint32(16) | signs[1:-1] << np.uint32(8) | signs[2:]
    whole = (doc[:-2] == doc[2:]) & (signs[1:-1] > 0) & ((signs[:-2] > 0) | (signs[2:] > 0))
    hashes = runs[whole] * np.uint32(0x9E3779B1) >> np.uint32(32 - 13)
    return np.concatenate((words.doc, doc[:-2][whole])), np.concatenate((words.hash % np.uint64(BUCKETS), hashes)).astype(np.int64)


def separate(buckets: list[np.ndarray], shares: list[np.ndarray], sign: np.ndarray) -> np.ndarray:
    """Weight of each bucket in the machine that separates texts of sign 1 from those of sign -1.

    Dual coordinate descent: each text in turn gets the weight that puts it on its side of the margin.
    """
    total = np.bincount(np.concatenate(buckets), weights=np.concatenate(shares), minlength=BUCKETS)
    scale = 1 / np.sqrt(total / len(sign) + 1 / BUCKETS)  # frequent features vary more
    rows = [x * scale[b] for b, x in zip(buckets, shares)]
    rows = [x / max(np.linalg.norm(x), 1e-9) for x in rows]
    weights, held, dice = np.zeros(BUCKETS), np.zeros(len(sign)), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in dice.permutation(len(sign)):
            new = np.clip(held[i] + 1 - sign[i] * (weights[buckets[i]] @ rows[i]), 0, COST)
            weights[buckets[i]] += (new - held[i]) * sign[i] * rows[i]
            held[i] = new
    weights *= scale
    typical = np.mean([abs(weights[b] @ x) for b, x in zip(buckets, shares)])
    return weights / max(typical, 1e-9)


@dataclass
class LanguageModel:
    """The learned languages of each family, and the weights of each machine.

    ``machines`` has one for each family, under its name, and one for each two related languages.
    """

    families: dict[str, list[str]]
    machines: dict[str | tuple[str, str], np.ndarray]

    def predict(self, docs: DataFrame, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
        """``docs`` with the language of each text, and how clear it is (0 to 1)."""
        shared = docs.sparkSession.sparkContext.broadcast((self.families, self.machines))

        def judge(rows: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
            families, machines = shared.value
            doc, bucket = _features(texts)
            known = pc.fill_null(pc.match_substring_regex(rows.column(text), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not families:
                known[:] = False
            languages, margins = _decide(doc, bucket, len(texts), families, machines)
            return [pa.array(np.where(known, languages, UNKNOWN), pa.string()),
                    pa.array(np.where(known, 1 / (1 + np.exp(-2 * np.clip(margins, 0, 50))), 0.0))]

        return add_from_text(docs.drop(*{name, score} - {text}), text, f"{name} string, {score} double", judge)


def _decide(doc: np.ndarray, bucket: np.ndarray, n: int, families: dict, machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """Language of each of ``n`` texts, and the smallest margin on the way to it."""
    length = np.maximum(np.bincount(doc, minlength=n), 1)
    languages, margins = np.full(n, UNKNOWN, object), np.full(n, np.inf)
    if len(families) > 1:
        sides = np.array([np.bincount(doc, weights=machines[f][bucket], minlength=n) / length for f in families])
        family = sides.argmax(axis=0)
        margins = sides.max(axis=0)
    else:
        family = np.zeros(n, int)
    for at, related in enumerate(families.values()):
        own = family == at
        inside = own[doc]
        part, buckets = doc[inside], bucket[inside]
        wins, least = np.zeros((len(related), n)), np.full((len(related), n), np.inf)
        for (i, a), (j, b) in combinations(enumerate(related), 2):
            side = np.bincount(part, weights=machines[a, b][buckets], minlength=n) / length
            for winner, margin in ((i, side), (j, -side)):
                wins[winner] += (margin > 0) + np.tanh(margin) / (2 * len(related))  # equal wins: the clearer ones
                least[winner] = np.minimum(least[winner], margin)
        best = wins.argmax(axis=0)
        languages[own] = np.array(related, object)[best[own]]
        margins[own] = np.minimum(margins, least[best, np.arange(n)])[own]
    return languages, margins


def _family_of(languages: list[str]) -> dict[str, list[str]]:
    """The given languages by family."""
    named = {language: family for family, members in FAMILIES.items() for language in members}
    out: dict[str, list[str]] = {}
    for language in sorted(languages):
        out.setdefault(named.get(language, f"only {language}"), []).append(language)
    return out


def _learned_texts(docs: DataFrame, doc_id: str, text: str, lang: str) -> DataFrame:
    """``lang, buckets, shares`` of LEARNED_TEXTS texts of each language at most, chosen by their ids' hash."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEARNED_TEXTS)

    def describe(_, texts: Texts) -> list[pa.Array]:
        doc, bucket = _features(texts)
        both, counts = np.unique(doc * BUCKETS + bucket, return_counts=True)
        length = np.bincount(doc, minlength=len(texts))
        bounds = pa.array(np.searchsorted(both, np.arange(len(texts) + 1) * BUCKETS), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (both % BUCKETS, counts / length[both // BUCKETS])]

    texts = docs.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])  # bounded for each language
    return add_from_text(texts, "text", "buckets array<long>, shares array<double>", describe).select("lang", "buckets", "shares")


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages of ``docs``; rows without a language are not used."""
    texts = stored(_learned_texts(docs, doc_id, text, lang), "learned-texts")
    families = _family_of([row.lang for row in texts.select("lang").distinct().collect()])
    # Languages on either side of each machine.
    sides: dict[str | tuple[str, str], tuple[list[str], list[str]]] = {}
    for family, related in families.items():
        others = [x for name, members in families.items() if name != family for x in members]
        if others:
            sides[family] = related, others
        sides |= {(a, b): ([a], [b]) for a, b in combinations(related, 2)}
    names = list(sides)
    if not names:
        return LanguageModel(families, {})
    parts = [(language, number, sign) for number, name in enumerate(names)
             for sign, members in zip((1, -1), sides[name]) for language in members]

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[frame.buckets.map(len) > 0]
        weights = separate(list(frame.buckets), list(frame.shares), frame.sign.to_numpy())
        return pd.DataFrame({"machine": frame.machine.iloc[:1], "weights": [weights]})

    plan = docs.sparkSession.createDataFrame(parts, "lang string, machine int, sign int")
    fitted = texts.join(F.broadcast(plan), "lang").groupBy("machine").applyInPandas(fit, "machine int, weights array<double>")
    return LanguageModel(families, {names[row.machine]: np.array(row.weights) for row in fitted.collect()})
