"""Language prediction on held-out texts, invented and real."""

import random

import pytest
from pyspark.sql import functions as F

from closebook.llm.jobs import document_languages
from closebook.llm.languages import fit_languages

# Made up for the test: related languages share most words, and spell some of them differently.
WORDS = {
    "es": "la casa es grande y el perro come pan con agua en una mesa donde nunca llueve mucho",
    "pt": "a casa é grande e o cão come pão com água em uma mesa onde nunca chove muito",
    "de": "das haus ist groß und der hund frisst brot mit wasser an einem tisch wo es nie regnet",
    "nl": "het huis is groot en de hond eet brood met water aan een tafel waar het nooit regent",
    "fi": "talo on suuri ja koira syö leipää veden kanssa pöydässä jossa ei koskaan sada paljon",
}


def invented(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        words = rng.choices(WORDS[lang].split(), k=rng.randrange(6, 40))
        rows.append((i, " ".join(words).title() + " 42!", lang, "clash", 7.0))
    return rows


SCHEMA = "doc_id long, text string, lang string, lang_pred string, score double"


def test_related_languages_are_told_apart(spark, odd_texts):
    docs = spark.createDataFrame(invented(600) + [(1000 + i, t, None, "x", 0.0) for i, t in enumerate(odd_texts)], SCHEMA)
    rows = fit_languages(docs.where("doc_id < 300")).predict(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if 300 <= r.doc_id < 600]
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.97 * len(unseen)
    for row in rows[600:]:
        has_letters = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in WORDS and row.score > 0) if has_letters else (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize("known", [[], ["de"], ["de", "nl"], ["de", "fi"]])
def test_few_languages(spark, known):
    docs = spark.createDataFrame([r for r in invented(200) if r[2] in (known or ["de"])], SCHEMA)
    learned = docs if known else docs.limit(0)
    rows = fit_languages(learned.union(docs.selectExpr("doc_id", "NULL", "lang", "lang_pred", "score"))).predict(docs).collect()
    assert {r.lang_pred for r in rows} == set(known or ["und"])


def test_missing_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None), (1, "some text", None, None, None)], SCHEMA)
    model = fit_languages(docs)
    assert [tuple(r)[3:] for r in model.predict(docs).collect()] == [("und", 0.0)] * 2
    assert model.predict(docs.limit(0)).count() == 0


def test_held_out_documents(spark, small_dir):
    found = document_languages(spark, small_dir)
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    n, right = found.where("held_out").join(truth, "doc_id").agg(F.count("*"), F.count_if(F.expr("lang = lang_pred"))).first()
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"] and found.count() == truth.count()
    assert n > 200 and right >= 0.98 * n
