"""The pipeline's stages, each on what its predecessor kept."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closebook.llm import leaks


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stages(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, total = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns
        assert kept.join(docs, "doc_id", "left_anti").where("doc_id IS NOT NULL").count() == 0
        assert total * 0.5 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() == docs.select("doc_id").distinct().count()
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert leaks.find_leaks(docs.select("doc_id", "text"), benchmark).where(F.size("hits") > 0).count() == 0


def test_run(spark, tiny_dir):
    done = corpus_pipeline.run(spark, tiny_dir)
    assert done.columns == ["doc_id", "text", "lang", "source", "n_chars", "tokens"]
    assert done.where("text <> '' AND size(tokens) = 0").count() == 0 < done.count()
