"""The publish gate: blocked when a check fails, atomic when all pass."""

from __future__ import annotations

import os

import pytest

from closebook.operators import checks
from closebook.plans import check_jobs


def test_gate_reports_failures_and_blocks(spark, small_dir):
    report = {r["check_name"]: r for r in check_jobs.publish_gate(spark, small_dir).collect()}
    assert set(report) == {"fx_rates", "live_vs_flash", "single_source", "loaded_files"}
    assert report["single_source"]["passed"] and report["single_source"]["failures"] == 0
    assert not report["fx_rates"]["passed"] and report["fx_rates"]["failures"] > 0
    assert {r["published"] for r in report.values()} == {False}


def test_publish_raises_naming_failed_checks(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    report = checks.summarize_checks(spark, {"a": (0, 3), "b": (2, 3), "c": (0, 0)})
    with pytest.raises(checks.PublishBlocked, match="b, c"):
        check_jobs.publish(spark, df, report, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_publish_writes_whole_table_when_checks_pass(spark, tmp_path):
    df = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-02-01")], "x int, period string")
    report = checks.summarize_checks(spark, {"a": (0, 3)})
    assert report.first()["published"]
    target = str(tmp_path / "out")
    check_jobs.publish(spark, df, report, target)
    assert sorted(r["x"] for r in spark.read.parquet(target).collect()) == [1, 2]
    assert [p for p in os.listdir(tmp_path) if "staging" in p] == []
