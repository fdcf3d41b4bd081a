"""The similarity join against a comparison of all pairs, on invented texts near the limit."""

import random
import re

import numpy as np
import pytest

from closebook.llm import near_duplicates
from closebook.llm.components import components
from closebook.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def groups(sets, ids):
    """Smallest id of each row's component, by comparing all pairs."""
    label = list(range(len(sets)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                label[find(i)] = find(j)
    low = {}
    for i in range(len(sets)):
        low[find(i)] = min(ids[i], low.get(find(i), ids[i]))
    return [low[find(i)] for i in range(len(sets))]


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] * rng.randrange(2)
    return " ".join(words)


def test_groups_match_all_pairs(make_docs, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts) + ["A b c d e", "a B c d e\n", "a b c d", "a b c d e f", "a b c d e f g h i"]
    notice = " ".join(f"notice{i}" for i in range(60))  # shared by many texts that are no copies
    for size in (6, 9, 20, 70, 250, 900):
        for _ in range(6):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [edited(base, rng.randrange(0, max(2, size // 18)), rng) for _ in range(12)]
    texts += [notice + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 80))) for _ in range(150)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = {r.doc_id: r for r in near_duplicate_groups(make_docs(texts, ids)).collect()}
    sets = [shingles(t) for t in texts]
    want = groups(sets, ids)
    assert len(rows) == len(texts)
    assert [rows[i].n_shingles for i in ids] == [len(s) for s in sets]
    assert [rows[i].component_id for i in ids] == want
    assert 50 < len(set(want)) < len(texts) - 100


def test_copies_in_other_partitions_hide_no_link(make_docs):
    """Of a copied text and two truncated versions, only the two versions are linked."""
    texts = []
    for group in range(60):
        words = [f"g{group}w{i}" for i in range(31)]
        texts += [" ".join(words[:n]) for n in (31, 20, 24)]  # 27, 16 and 20 shingles
    docs = make_docs(texts * 2, ids=range(2 * len(texts))).repartition(8, "doc_id")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    want = groups([shingles(t) for t in texts], range(len(texts)))
    assert [found[i] for i in range(2 * len(texts))] == want * 2


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 400")
    ids, texts = zip(*[(r.doc_id, r.text) for r in docs.collect()])
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert [found[i] for i in ids] == groups([shingles(t) for t in texts], ids)


def test_repeated_rows_and_empty_table(make_docs):
    rows = near_duplicate_groups(make_docs(["a b c", "a b c", None, "x"], ids=[4, 4, 5, 9])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.component_id, r.n_classes) for r in rows] == [(4, 4, 1), (4, 4, 1), (5, 5, 0), (9, 9, 1)]
    assert near_duplicate_groups(make_docs([])).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i + 1, i) for i in range(40)], [(9, i) for i in range(9)] + [(20, 21)]])
def test_components(spark, links):
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for link in links for x in link if link[0] != link[1]}
    assert found == {n: 20 if n in (20, 21) and len(links) == 10 else min(nodes) for n in nodes}


def test_classes_that_share_many_keys_meet_once(spark):
    shared = [*range(0, 40), *range(60, 100)]
    rows = [(key, name) for name, keys in ((1, range(100)), (2, shared), (3, [99])) for key in keys]
    keys = near_duplicates._with_earlier_keys(spark.createDataFrame(rows, "key long, class long"))
    left, right = keys.toDF("key", "a", "earlier_a"), keys.toDF("key", "b", "earlier_b")
    met = left.join(right, "key").where("a < b AND NOT arrays_overlap(earlier_a, earlier_b)").select("a", "b", "key").collect()
    assert sorted(map(tuple, met)) == [(1, 2, 0), (1, 2, 60), (1, 3, 99), (2, 3, 99)]


def test_few_links_are_joined_in_one_task(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = components(spark.createDataFrame([(9, i) for i in range(9)] + [(20, 21), (21, 22)], "a long, b long"))
        assert {r.node: r.root for r in found.collect()} == {**dict.fromkeys(range(10), 0), 20: 20, 21: 20, 22: 20}
        assert len(found.inputFiles()) == 1
    finally:
        spark.conf.set(setting, before)


def test_texts_that_resemble_each_other_a_little_make_no_pairs(spark):
    """Each bucket holds a linked pair in different components and many texts that only share a passage with it."""
    shared = np.arange(1, 101, dtype=np.uint64)
    sets = [near_duplicates.mix(np.concatenate((shared[:100 - n], 1000 * (i + 1) + np.arange(n, dtype=np.uint64))))
            for i, n in enumerate([2, 2] + [60] * 60)]
    classes = spark.createDataFrame([(i, i, len(x), near_duplicates.parity_sketch(x).tolist()) for i, x in enumerate(sets)],
                                    "class long, doc long, n long, sketch array<long>")
    buckets = classes.selectExpr("explode(sequence(1L, 300L)) AS key", "class", "class AS root")
    assert [tuple(r) for r in near_duplicates._drawn_pairs(buckets, classes, 1).collect()] == [(0, 1, 0, 1)]


def test_texts_that_share_many_shingles_meet_in_one_bucket(make_docs):
    """Three texts are alike in most shingles; each of the other two is held once, however many cells they share."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:n]) for n in (300, 290, 280)] + [" ".join(f"x{i}" for i in range(300))]
    rows = near_duplicates._buckets(make_docs(texts)).collect()
    assert len([r for r in rows if r.key != r["class"]]) <= 3 and len({r["class"] for r in rows} | {r.key for r in rows}) == 3
    assert any(r.more for r in rows)


@pytest.mark.parametrize("size", [8, 40, 100, 400, 1100, 3000])
def test_linked_sets_share_cells_to_spare(size):
    for seed in range(20):
        values = near_duplicates.mix(np.arange(2 * size, dtype=np.uint64) + np.uint64(10_000 * seed + 1))
        one, other = np.sort(values[:size]), np.sort(values[size // 7:size + size // 7])  # six sevenths are shared
        smaller = np.sort(values[:-(-3 * size // 4)])
        for a, b in ((one, other), (one, smaller)):
            keys = [near_duplicates.join_keys(x, np.zeros(len(x), np.uint8)) for x in (a, b)]
            assert len(np.intersect1d(*keys)) > min(len(a), len(b)) // near_duplicates.SPARE
