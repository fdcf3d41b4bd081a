"""Context limits that no document's length equals."""

from closebook.llm.length_histogram import context_limits, with_limits


def test_limits_between_lengths(spark):
    lengths = [3, 10, 10, 5000, 9000]
    asked = [1, 4, 10, 4096, 6000, 20_000]
    table = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, documents long")
    rows = {r.n_tokens: r for r in context_limits(with_limits(table, asked)).collect()}
    assert set(rows) == {*lengths, *asked}
    for n, r in rows.items():
        longer = [x for x in lengths if x > n]
        assert (r.documents, r.longer_documents, r.longer_tokens) == (lengths.count(n), len(longer), sum(longer))
        assert r.kept_tokens == sum(min(x, n) for x in lengths) and abs(r.quantile - (1 - len(longer) / 5)) < 1e-9


def test_limits_without_documents(spark):
    none = spark.createDataFrame([], "n_tokens long, documents long")
    assert [(r.kept_tokens, r.quantile) for r in context_limits(with_limits(none, [512])).collect()] == [(0, None)]
