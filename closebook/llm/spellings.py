"""Spelling variants: words that differ in one letter, grouped under the form that prevails.

Words one edit apart have almost the same letters. Every word is therefore described by how often
each group of letters occurs in it, and these counts, one group per level, form a trie. One edit
adds a letter (a surplus of one), removes one (a deficit of one) or does both, so a search that may
spend one of each on its way down reaches every near word. It goes depth first, for many words at
once. The words at a leaf are then compared letter by letter.

One edit leaves either the beginning or the end of a word as it is. Words are therefore spread over
tasks by both, which are the root level of the tries. Beginnings and ends that very many words
share are split further, so no task holds more than a bounded number of words.

Words are runs of the letters A-Z and U+00C0 to U+00FF; only A-Z are lower-cased. A missing or empty
text has none, and repeated rows count as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import stored

# Letters that are counted together, one group per level of the trie; all others form the last group.
LETTER_GROUPS = ["e", "n", "i", "s", "r", "a", "t", "o", "l", "u", "dh", "cg", "mp", "bfv", "kwz"]
# Words compared in one task, twice at most.
TASK_WORDS = 20_000
# Different words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
# Node or word pairs followed at a time.
PAIRS_AT_ONCE = 1 << 20
# Longer words are compared one by one.
WIDTH = 32

_WORD = re.compile("[a-z\u00c0-\u00ff]+")

_LEVELS = len(LETTER_GROUPS) + 1
_COUNT_BITS = 20


def words_of(text: str | None) -> list[str]:
    """The words of a text in order, with A-Z lower-cased."""
    return _WORD.findall(text.encode().lower().decode()) if text else []  # bytes have lower case for A-Z only


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 7) -> DataFrame:
    """``word, n``: how often each word of at least ``least_letters`` letters occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in chain(batches, [None]):
            for value in batch.column(0) if batch else ():
                found.update(words_of(value.as_py()))
            if batch is None or len(found) > COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()

    return (docs.select(text).mapInArrow(count, "word string, n long").where(F.char_length("word") >= least_letters)
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """A row for each word (in Latin-1) and a column for each letter group; counts beyond a million are alike."""
    group_of = np.full(256, _LEVELS - 1)
    for level, letters in enumerate(LETTER_GROUPS):
        group_of[list(letters.encode())] = level
    owner = np.repeat(np.arange(len(words)), [len(x) for x in words])
    group = group_of[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(owner * _LEVELS + group, minlength=len(words) * _LEVELS)
    return np.minimum(counts, (1 << _COUNT_BITS) - 1).reshape(-1, _LEVELS)


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


class _Trie:
    """Words by their key and letter counts: the nodes of each level, and the words at each leaf."""

    def __init__(self, words: list[bytes], keys: np.ndarray):
        node = np.zeros(len(words), np.int64)
        # For each level: parent and value of every node, as one ascending number.
        self.levels = []
        for values in (keys, *letter_counts(words).T):
            codes, node = np.unique(node << _COUNT_BITS | values, return_inverse=True)
            self.levels.append(codes)
        self.order = np.argsort(node, kind="stable")
        self.leaves = np.searchsorted(node[self.order], np.arange(len(codes) + 1))
        self.words = words
        self.length = np.array([len(x) for x in words])
        self.letters, self.backwards = (np.array(x, f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
                                        for x in (words, [x[::-1] for x in words]))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each member, and its place within."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _confirmed(one: _Trie, two: _Trie, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of words are one edit apart: what they share in front and at the end leaves one letter at most."""
    shared = (one.letters[i] == two.letters[j]).argmin(axis=1) + (one.backwards[i] == two.backwards[j]).argmin(axis=1)
    length = np.maximum(one.length[i], two.length[j])
    near = shared >= length - 1
    for at in np.flatnonzero(length >= WIDTH):
        near[at] = one_edit_apart(one.words[i[at]], two.words[j[at]])
    return near


def near_pairs(one: _Trie, two: _Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words with equal keys that are one edit apart."""
    start = np.zeros(1, np.int64)
    todo = [(0, start, start, start, start)]
    while todo:
        level, a, b, surplus, deficit = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(level, *(x[part] for x in (a, b, surplus, deficit))) for part in (slice(half), slice(half, None))]
        elif level == len(one.levels):
            width = np.diff(two.leaves)[b]
            sizes = np.diff(one.leaves)[a] * width
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), PAIRS_AT_ONCE), side="right")
            for low, high in zip(cuts, [*cuts[1:], len(a)]):
                pair, place = _spread(sizes[low:high])
                pair += low
                i = one.order[one.leaves[a][pair] + place // width[pair]]
                j = two.order[two.leaves[b][pair] + place % width[pair]]
                near = _confirmed(one, two, i, j)
                yield i[near], j[near]
        elif len(a):
            codes, others = one.levels[level], two.levels[level]
            low, high = (np.searchsorted(codes, (a + step) << _COUNT_BITS) for step in (0, 1))
            pair, place = _spread(high - low)
            child = low[pair] + place
            value = codes[child] & (1 << _COUNT_BITS) - 1
            found = []
            for change in (-1, 0, 1) if level else (0,):
                used, missing = surplus[pair] + (change > 0), deficit[pair] + (change < 0)
                wanted = (b[pair] << _COUNT_BITS) + value + change
                at = np.minimum(np.searchsorted(others, wanted), len(others) - 1)
                hit = (others[at] == wanted) & (value + change >= 0) & (used <= 1) & (missing <= 1)
                found.append((child[hit], at[hit], used[hit], missing[hit]))
            todo.append((level + 1, *map(np.concatenate, zip(*found))))


def _match(frame: pd.DataFrame) -> pd.DataFrame:
    """``word, near, near_n`` for the near words of one task, both ways."""
    begins = frame["part"].str.startswith("<").to_numpy()
    words = [x.encode("latin-1") for x in frame["word"]]
    keys = pd.factorize(frame["part"])[0]
    sides = [np.flatnonzero(frame["piece"] == frame[side].iloc[0]) for side in ("low", "high")]
    one, two = (_Trie([words[i] for i in rows], keys[rows]) for rows in sides)
    i, j = (np.concatenate(x) for x in zip(*near_pairs(one, two), 2 * [np.zeros(0, np.int64)]))
    i, j = sides[0][i], sides[1][j]
    # Words that share both parts meet twice, and those of one piece in either order.
    head = frame["head"].to_numpy()
    once = (begins[i] | (head[i] != head[j])) & ((i < j) | (frame["low"].iloc[0] < frame["high"].iloc[0]))
    i, j = np.concatenate((i[once], j[once])), np.concatenate((j[once], i[once]))
    return pd.DataFrame({"word": frame["word"].to_numpy()[i], "near": frame["word"].to_numpy()[j], "near_n": frame["n"].to_numpy()[j]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for each two of the distinct ``words`` (``word, n``) that are one edit apart, both ways."""
    least, total = words.agg(F.min(F.char_length("word")), F.count("*")).first()
    head = (least or 0) // 2
    parts = words.select("word", "n", F.expr(f"left(word, {head})").alias("head")).withColumn(
        "part", F.explode(F.expr(f"array(concat('<', head), concat('>', right(word, {(least or 0) - head})))")))
    sizes = parts.groupBy("part").agg(F.ceil(F.count("*") / TASK_WORDS).cast("int").alias("pieces"))
    # Rare parts are put together; a frequent one becomes a grid, in which every two of its pieces meet.
    tasks = 1 + 2 * total // TASK_WORDS
    cells = (parts.join(sizes, "part")
             .withColumn("task", F.expr(f"IF(pieces = 1, pmod(xxhash64(part), {tasks}), xxhash64(part))"))
             .withColumn("piece", F.expr("CAST(pmod(xxhash64(word), pieces) AS int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
             .withColumns({"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}))
    return cells.groupBy("task", "low", "high").applyInPandas(_match, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, dominance: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``words`` (``word, n``).

    ``form`` is the most frequent near word (of equals the first in code-point order) if it occurs
    at least ``dominance`` times as often, and null otherwise. ``root`` is where the forms lead to.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    judged = words.join(near, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0) AS n_near", f"-best.col1 >= {dominance} * n AS varies", "best.near AS form", "-best.col1 AS form_n")
    judged = stored(judged.selectExpr("word", "n", "n_near", "IF(varies, form, NULL) AS form", "IF(varies, form_n, NULL) AS form_n"), "forms")
    roots = _roots(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` with the last form; each step doubles the distance. Forms grow in frequency, so they form no circle."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")
