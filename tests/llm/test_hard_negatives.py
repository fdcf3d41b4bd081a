"""Hard negatives against the scores of all pairs."""

import math
import random

import pytest

from closebook.llm import hard_negatives as hn

SCHEMA = "vec_id long, vector array<float>, label int, score int, bucket string"


def expected(rows, anchors):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors:
        if a not in rows:
            continue
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i) for i, (_, v) in rows.items() if i != a)
        own = [(i, -s) for s, i in scores if rows[i][0] == rows[a][0]][:5]
        for positive, best in own:
            hard = [(i, -s) for s, i in scores if rows[i][0] != rows[a][0] and 50 * best <= -100 * s <= 95 * best][:3]
            out += [(a, positive, rank, i, best, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


def some_rows(width, n=400, seed=2):
    """Invented vectors around a few centres, of different lengths, some repeated or unusable."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        stretch, centre = rng.choice((0.01, 0.3, 1, 4)), rng.choice(centres)
        rows.append((i, [round(stretch * (x + rng.gauss(0, 0.3)), 1) for x in centre], rng.randrange(4), i, "x"))
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] * width, [0.0] * width, [1.0], [-1.0] * (width + 2)]
    return rows + [(n + i, v, 1, i, None) for i, v in enumerate(odd)] + [(n + 20, [1.0] * width, None, 1, "y"), *rows[:9]]


@pytest.mark.parametrize(("width", "sizes"), [(2, (8000, 2000)), (12, (8000, 2000)), (5, (37, 11))])
def test_all_pairs(spark, monkeypatch, width, sizes):
    monkeypatch.setattr(hn, "BUCKET_ROWS", sizes[0])
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", sizes[1])
    rows = some_rows(width)
    vectors = hn.whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "vector", "label", scale=256)
    anchors = [*range(0, 400, 9), 401, 405, 406, 407, 420]
    found = hn.hard_negatives(vectors, spark.createDataFrame([(i,) for i in anchors], "id long")).collect()
    assert sorted(map(tuple, found)) == expected(rows, anchors)
    assert len(found) > 100


def test_empty_table(spark):
    vectors = hn.whole_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "vector", "label", scale=256)
    assert hn.hard_negatives(vectors, vectors.select("vec_id")).count() == 0
