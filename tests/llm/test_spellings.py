"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from closebook.llm import spellings


def apart(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def expected(counts, dominance=10):
    out = {}
    for word, n in counts.items():
        near = [x for x in counts if abs(len(x) - len(word)) < 2 and apart(word, x) == 1]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= dominance * n else None
        out[word] = [form, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row.insert(1, root)
    return {word: tuple(row) for word, row in out.items()}


def found(words):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(words).collect()}


def some_words(seed=3):
    """Invented words with many near ones, some of them hardly different in letters."""
    rng = random.Random(seed)
    counts = {"aaaaaaaa": 5, "aaaaaaaaa": 50, "aaaaaaa": 500, "éèàüöñç": 3, "éèàüöñc": 30, "x" * 300: 4, "x" * 299 + "y": 40}
    for _ in range(60):
        word = "".join(rng.choice("enisratolé") for _ in range(rng.randrange(7, 11)))
        counts[word] = rng.choice((3, 40, 500, 6000))
        for _ in range(6):
            at = rng.randrange(len(word))
            near = word[:at] + rng.choice(["", "e", "ü", word[at] * 2]) + word[at + rng.randrange(2):]
            counts.setdefault(near, rng.choice((2, 2, 30, 400)))
    return counts


def test_variants_match_all_pairs(spark):
    counts = some_words()
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_large_keys_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(spellings, "TASK_WORDS", 7)
    monkeypatch.setattr(spellings, "PAIRS_AT_ONCE", 5)
    counts = some_words(4)
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_words_of_odd_texts(make_docs, odd_texts):
    texts = [*odd_texts, "Élan Vital-ITÉ straßen STRAßen x÷y", "straßen"]
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    for least in (1, 7):
        words = {r.word: r.n for r in spellings.count_words(make_docs(texts), least_letters=least).collect()}
        assert words == {w: n for w, n in counts.items() if len(w) >= least}


def test_empty_table(make_docs):
    assert spellings.spelling_variants(spellings.count_words(make_docs([]))).count() == 0
