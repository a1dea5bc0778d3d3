"""Plan checks: pruned scans, partial top-k, no cartesian products, Python only where meant."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from webdelta.plans import (
     site_jobs,
)
from webdelta.functions.parsing import literal_prefixes, site_match_filter
from tests.conftest import data_root
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_visit_totals_reads_only_needed_columns(spark, sf):
    plan = plan_of(site_jobs.visit_totals_job(spark, sf))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for col in ("version", "watch_ids", "is_new_user", "duration_sec"):
        assert col in schema
    for col in ("start_url", "end_url", "goal_ids", "client_id", "loaded_at"):
        assert col not in schema


def test_top_pages_limits_before_the_shuffle(spark, sf):
    plan = plan_of(site_jobs.top_pages_job(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_patterns_without_a_prefix_still_filter(spark):
    rows = spark.createDataFrame([("http://a.example/x",), ("HTTP://A.example/",), (None,)], "url string")
    for pattern, n in (("^https?://a", 1), ("(?i)^http://a", 2), (".*example", 2), ("(http|HTTP)://", 2), ("x*", 2), ("^http:(//a[.]|y)?", 1)):
        assert rows.where(site_match_filter("url", pattern)).count() == n, pattern


@pytest.mark.parametrize("pattern,prefixes", [
    ("^https?://(www[.])?s[.]x", ["http://s.x", "http://www.s.x", "https://s.x", "https://www.s.x"]), ("a(b|c+)d", ["a"]),
    ("(?i)a", []), (".a", []), ("a?", []), ("[ab]c.*", ["ac", "bc"]), ("a|", []), ("ab?c", ["abc", "ac"]), ("(", []),
])
def test_literal_prefixes(pattern, prefixes):
    assert literal_prefixes(pattern) == prefixes


def test_site_comparison_reads_the_visits_twice(spark, sf, tmp_path, monkeypatch):
    """Every table is planned from files: count the written plans that scan the visit export."""
    from webdelta.plans import site_comparison
    from webdelta.plans.settings import JobSettings
    scans, write = [], site_comparison.write_and_read

    def counted(spark, df, path, **kwargs):
        scans.append(plan_of(df).count("visit_log.parquet"))
        return write(spark, df, path, **kwargs)

    monkeypatch.setattr(site_comparison, "write_and_read", counted)
    site_comparison.run_site_comparison(spark, sf, str(tmp_path), JobSettings())
    assert sum(scans) == 2


def test_top_entry_page_uses_partial_aggregates(spark, sf):
    plan = plan_of(site_jobs.top_landing_page_job(spark, sf))
    assert "Window" not in plan and "partial_min" in plan
