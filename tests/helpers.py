"""Comparison helpers: Spark results against DuckDB statements or Python brute force."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Order-insensitive equality of a Spark result with expected rows (repeats counted)."""
    if columns is not None:
        assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = bag(spark_df.collect())
    want = bag(expected_rows)
    only_got, only_want = got - want, want - got
    assert not only_got and not only_want, (
        f"{sum(only_got.values())} unexpected, {sum(only_want.values())} missing; "
        f"e.g. {list(only_got)[:2]} / {list(only_want)[:2]}"
    )


def assert_matches_sql(spark_df, con, sql):
    rel = con.sql(sql)
    assert_same_rows(spark_df, rel.fetchall(), rel.columns)
