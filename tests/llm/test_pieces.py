"""SentencePiece ids against the library's own for whole texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from closebook.llm.pieces import PieceEncoder, best_states, compose, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def invented(rng, n):
    """Made up for the test: words, runs of spaces and letters, and text without any space."""
    parts = ["the quick ", "   ", "aaaa", "abab" * 5, "\n", "漢字かな", "é", "ing", "tion", "http://x.y/z?", "0123456789", "\U0001f600", " "]
    return "".join(rng.choice(parts) for _ in range(n))


@pytest.mark.parametrize("chunk", [40, 300, 1 << 15])
def test_ids_and_round_trip(spark, make_docs, odd_texts, small_dir, model, chunk):
    rng = random.Random(chunk)
    texts = odd_texts + [invented(rng, n) for n in (5, 50, 400)] + ["".join(rng.choices("abcdeinrst", k=3000))]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 40").collect()]
    library, encoder = SentencePieceProcessor(model_file=model), PieceEncoder(model)
    rows = decode_pieces(encode_pieces(make_docs(texts), encoder, chunk=chunk), encoder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode(text)
        assert row.decoded == text


def test_products_are_associative():
    rng = np.random.default_rng(1)
    a, b, c = (np.where(rng.random(shape) < 0.5, 0.0, -np.inf) for shape in ((1, 4), (4, 3), (3, 5)))
    assert np.array_equal(compose(compose(a, b), c), compose(a, compose(b, c)))
    assert best_states([np.array([[-np.inf, 0.0]]), np.array([[0.0], [0.0]])]) == [1, 0]


def test_repeated_rows_and_empty_table(make_docs, model):
    encoder = PieceEncoder(model)
    rows = encode_pieces(make_docs(["a b " * 50] * 2 + [None], ids=[3, 3, None]), encoder, chunk=20).collect()
    assert sorted(len(r.tokens) for r in rows) == [0, 101, 101]
    assert encode_pieces(make_docs([]), encoder).count() == 0


def test_a_column_named_like_the_result_is_replaced(make_docs, model):
    encoder = PieceEncoder(model)
    docs = make_docs(["one two", None]).withColumnRenamed("hits", "tokens")
    rows = encode_pieces(docs, encoder).orderBy("doc_id").collect()
    assert list(rows[0].tokens) == encoder.whole.encode("one two") and rows[1].tokens == []


def test_words_are_remembered_without_the_signs_around_them(model):
    encoder = PieceEncoder(model)
    for text in ("one one, one. one? one\none", "one!", "one;;"):
        assert encoder.encode(encoder.marked(text)).tolist() == encoder.whole.encode(text)
    assert sum("one" in word for word in encoder._words) == 2  # with and without a space before it


def test_signs_and_letters_of_any_script_next_to_each_other(model):
    encoder, rng = PieceEncoder(model), random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices("ab zé.,”“0 1\n#ł=日\u0301ñ×▁ -'", k=rng.randint(1, 14)))
        assert encoder.encode(encoder.marked(text)).tolist() == encoder.whole.encode(text)
