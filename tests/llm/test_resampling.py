"""Resampling keeps unseen target texts and rejects others, on invented and on labelled texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.resampling import add_log_weight, fit_resampler, kth_greatest, ngram_counts


def test_rejects_what_the_target_is_not(spark, make_docs, odd_texts):
    rng = random.Random(2)
    good = [" ".join(rng.choices([f"good{i}" for i in range(50)], k=120)) for _ in range(300)]
    junk = [" ".join(rng.choices([f"junk{i}" for i in range(50)], k=120)) for _ in range(60)]
    docs = make_docs(good + junk + odd_texts)
    target = spark.createDataFrame([(i,) for i in range(200)] + [(None,), (5,)], "doc_id long")
    model = fit_resampler(docs, target)
    judged = {r.doc_id: r for r in model.judge(docs).collect()}
    assert len(judged) == len(good + junk + odd_texts)
    assert sum(judged[i].kept for i in range(300)) >= 290
    assert not any(judged[i].kept for i in range(300, 360))
    assert judged[360].log_weight == judged[361].log_weight == 0 and judged[360].kept
    kept = model.select(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in judged.items() if r.kept}


def test_labelled_documents_held_out(spark, small_dir):
    """Fitted on even ids, the choice separates the odd ones."""
    docs = spark.read.parquet(f"{small_dir}/../sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/../sf0.1/labels.parquet")
    target = labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0").select("doc_id")
    rates = (fit_resampler(docs, target).judge(docs).join(labels.where("toxic = 0 AND doc_id % 2 = 1"), "doc_id")
             .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect())
    rates = {r.quality: r.kept for r in rates}
    assert rates[1] > 0.98 and rates[0] < 0.2


def test_without_labels_or_documents(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long")
    docs = make_docs(["a b c", None])
    assert fit_resampler(docs, none).select(docs).count() == 2
    assert fit_resampler(make_docs([]), none).judge(make_docs([])).count() == 0


def test_counts_cover_every_ngram(make_docs):
    assert ngram_counts(make_docs(["a b a", None, "c", "a  b"]), buckets=64).sum() == 3 + 2 + 1 + 2 + 1
    weights = add_log_weight(make_docs(["a b", "a b"]), np.arange(64.0)).collect()
    assert weights[0].log_weight == weights[1].log_weight > 0


@pytest.mark.parametrize("few", [10, 100_000])
def test_kth_greatest(spark, few):
    rng = np.random.default_rng(3)
    values = np.concatenate((rng.normal(size=2000), np.full(500, 0.25), [1e9, -1e9]))
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 2, 700, 1000, 1300, len(values) - 1):
        assert kth_greatest(table, k, few) == np.sort(values)[-k]
    assert kth_greatest(table, len(values), few) == float("-inf")
