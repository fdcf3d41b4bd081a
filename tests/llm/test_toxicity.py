"""Toxic documents are rejected for a few words, on invented and on labelled texts."""

import random

from pyspark.sql import functions as F

from closebook.llm import jobs
from closebook.llm.toxicity import fit_toxicity


def test_few_words_decide_in_texts_of_any_length(spark, make_docs, odd_texts):
    rng = random.Random(6)
    # Made up for the test: "slur0" to "slur4" stand for insults.
    texts = [rng.choices([f"w{i}" for i in range(300)], k=rng.choice((30, 300, 3000))) for _ in range(400)]
    for words in texts[:100]:
        for i in range(3):
            words.insert(rng.randrange(len(words)), f"Slur{(i + rng.randrange(2)) % 5},")
    docs = make_docs([" ".join(words) for words in texts] + odd_texts)
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(400) if i % 2] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    judged = {r.doc_id: r.toxic for r in model.judge(docs).collect()}
    assert len(judged) == len(texts + odd_texts)
    assert sum(judged[i] for i in range(100)) >= 95
    assert sum(judged[i] for i in range(100, 400)) <= 6
    assert not judged[400] and not judged[401]
    kept = model.select(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, toxic in judged.items() if not toxic}


def test_without_labels_or_documents(spark, make_docs):
    docs = make_docs(["a b c", None])
    for rows in ([], [(0, 0), (1, 0)], [(0, 1), (1, 1)]):
        assert fit_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int")).select(docs).count() == 2
    assert fit_toxicity(make_docs([]), spark.createDataFrame([], "doc_id long, toxic int")).judge(make_docs([])).count() == 0


def test_labelled_documents_held_out(spark, small_dir):
    """Fitted on even ids, the filter rejects most toxic documents among the odd ones and few clean ones."""
    docs = spark.read.parquet(f"{small_dir}/../sf0.1/documents.parquet")
    labels = jobs.toxic_labels(spark, f"{small_dir}/../sf0.1")
    judged = fit_toxicity(docs, labels.where("doc_id % 2 = 0")).judge(docs).select("doc_id", F.col("toxic").cast("int").alias("found"))
    rates = {r.toxic: r.rejected for r in judged.join(labels.where("doc_id % 2 = 1"), "doc_id")
             .groupBy("toxic").agg(F.avg("found").alias("rejected")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.01, rates
