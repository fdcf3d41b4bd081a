"""Small invented documents with the odd rows that every text operator must survive."""

import pytest

SCHEMA = "doc_id long, text string, source string, lines string, hits string, document string"


@pytest.fixture
def make_docs(spark):
    """Documents from texts; the extra columns are named like things the operators use inside."""
    def make(texts, ids=None, source="s"):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, source, "x", "y", "z") for i, t in zip(ids, texts)], SCHEMA)
    return make


#: Made up for the tests: missing, empty, blank, non-ASCII, repeated and very long texts.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One two  three\tfour\x0bfive six\n ONE two three four five six ",
    "é è ß Σίσυφος x y 漢字 é", "a a a a a a", "a a a a a a", "#$ %|<>\r\nend\r\n",
    "word " * 30_000, "x" * 40_000, "\n".join(f"line {i % 7}" for i in range(3000)),
]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)
