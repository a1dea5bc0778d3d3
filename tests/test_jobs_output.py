"""Jobs write the tables they own, payloads hold the comparisons, exports round-trip."""

from __future__ import annotations

import json
import math
import os

import pytest

from webdelta.operators import goals, profile, site
from webdelta.plans import compare_jobs, ingest_jobs, report_jobs, site_comparison, site_jobs
from webdelta.plans.settings import JobSettings
from webdelta.session import output_dir
from webdelta.sources.tables import read_metric_table, read_table, require_columns
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_missing_metric_table_is_an_error(spark, fresh_dir):
    with pytest.raises(FileNotFoundError):
        read_metric_table(spark, os.path.join(fresh_dir, "full_metrics"))


def test_missing_required_columns_are_reported(spark):
    df = spark.createDataFrame([(1, 2.0)], "goal_id bigint, avg_steps double")
    with pytest.raises(ValueError, match="avg_duration_sec, version"):
        require_columns(df, ["goal_id", "avg_steps", "avg_duration_sec", "version"], "goal_stats")


def test_full_metrics_payload_matches_comparison(spark, sf):
    payload = json.loads(compare_jobs.full_metrics_analysis_payload_job(spark, sf).collect()[0].payload)
    cmp = {r.metric: r for r in compare_jobs.compare_site_metrics_job(spark, sf).collect()}
    assert set(payload["metrics_comparison"]) == set(cmp)
    for m, r in cmp.items():
        item = payload["metrics_comparison"][m]
        assert item["v1_value"] == pytest.approx(r.v1_value)
        assert item["change_percent"] == pytest.approx(r.change_percent)
    sig = {m for m, r in cmp.items() if r.is_significant}
    assert set(payload["significant_changes_20pct"]) == sig
    assert payload["total_metrics"] == 16 and payload["significant_changes_count"] == len(sig)
    assert payload["data_structure"]["total_rows"] == 2
    assert payload["data_structure"]["total_columns"] == 19
    assert payload["data_structure"]["versions_found"] == ["v1", "v2"]


def test_goals_payload_matches_comparison(spark, sf):
    payload = json.loads(compare_jobs.goals_analysis_payload_job(spark, sf).collect()[0].payload)
    cmp = compare_jobs.compare_goal_metrics_job(spark, sf).collect()
    goal_ids = {str(r.goal_id) for r in cmp}
    assert set(payload["goals_comparison"]) == goal_ids and payload["total_goals"] == len(goal_ids)
    sig = {str(r.goal_id) for r in cmp if r.is_significant}
    assert set(payload["significant_goals"]) == sig
    assert payload["significant_goals_count"] == len(sig)
    for r in cmp:
        entry = payload["goals_comparison"][str(r.goal_id)][r.metric]
        assert entry["v2_value"] == (pytest.approx(r.v2_value) if r.v2_value is not None else None)
        if r.is_significant:
            assert r.metric in payload["significant_goals"][str(r.goal_id)]
    cov = {r.version: r for r in goals.goal_coverage(read_table(spark, sf, "visit_log")).collect()}
    info = payload["versions_info"]
    assert info["v1_goal_ids"] == cov["v1"].goal_ids and info["v2_goals_count"] == cov["v2"].goals_count


def test_export_records_round_trip(spark, odd):
    catalog = read_table(spark, odd, "goal_catalog")
    records = ingest_jobs.export_table_records_job(spark, odd).collect()
    parsed = sorted((json.loads(r.record) for r in records), key=json.dumps)
    rows = sorted((r.asDict() for r in catalog.collect()), key=json.dumps)
    assert parsed == rows  # names, NULLs, white space and non-ASCII text all survive
    assert all(list(json.loads(r.record)) == catalog.columns for r in records)


def test_profile_table(spark, sf):
    pages = read_table(spark, sf, "page_stats")
    row = profile.profile_table(pages, ["page_id", "version", "sessions", "dwell_time"]).collect()[0]
    assert row.total_rows == pages.count() and row.total_columns == 25
    assert row.columns == pages.columns and row.data_types[:3] == ["bigint", "string", "string"]
    assert row.versions_found == ["v1", "v2"] and row.missing == ["dwell_time"]
    bare = profile.profile_table(pages.drop("version"), ["version"]).collect()[0]
    assert bare.versions_found == [] and bare.missing == ["version"]


def test_site_comparison_writes_every_output(spark, sf, fresh_dir):
    settings = JobSettings()
    graded = site_comparison.run_site_comparison(spark, sf, fresh_dir, settings)
    assert graded.count() == 19
    listing = set(os.listdir(fresh_dir))
    assert {"full_metrics", "advanced_metrics", "url_metrics", "goal_stats",
            "goal_stats_common_v1_v2", "metrics_report", "goals_report",
            "site_comparison"} <= listing
    assert {d for d in os.listdir(os.path.join(fresh_dir, "url_metrics")) if d.startswith("version=")} == {
        "version=v1", "version=v2"}
    report_dir = os.path.join(fresh_dir, "metrics_report")
    texts = [open(os.path.join(report_dir, f), encoding="utf-8").read()
             for f in os.listdir(report_dir) if f.startswith("part-")]
    doc = json.loads("".join(texts))
    sig = [r.metric for r in graded.collect() if r.is_significant]
    assert sorted(i["metric"] for i in doc["analysis"]) == sorted(sig)


def test_site_comparison_cli(spark, sf, fresh_dir):
    args = site_comparison.parse_args([
        "--data-dir", sf, "--out-dir", fresh_dir, "--baseline", "v1", "--candidate", "v2",
        "--pattern", "^https?://x", "--threshold", "20", "--top-n", "5"])
    assert (args.top_n, args.threshold, args.pattern) == (5, 20.0, "^https?://x")
    with pytest.raises(SystemExit):
        site_comparison.parse_args(["--data-dir", sf])


def test_rerun_replaces_written_table(spark, sf):
    first = site_jobs.build_full_metrics_job(spark, sf).collect()
    second = site_jobs.build_full_metrics_job(spark, sf).collect()
    assert sorted(first) == sorted(second)
    written = read_metric_table(spark, os.path.join(output_dir(spark), "full_metrics"))
    assert written.count() == 2


def test_insights_and_verdict(spark, sf):
    text = report_jobs.metric_insight_text_job(spark, sf).collect()
    assert text and all(r.insight and r.solution for r in text)
    verdict = report_jobs.page_report_conclusion_job(spark, sf).collect()
    assert len(verdict) == 1 and verdict[0].winning_version in ("v1", "v2", "tie")
    assert verdict[0].reason.startswith("v2 has")
    goal_text = report_jobs.goal_insight_text_job(spark, sf).collect()
    assert all(r.insight for r in goal_text)


def test_rate_tests(spark, sf):
    rows = {r.metric: r for r in compare_jobs.rate_change_significance_job(spark, sf).collect()}
    totals = {r.version: r for r in site.visit_totals(read_table(spark, sf, "visit_log")).collect()}
    n1, n2 = totals["v1"].total_visits, totals["v2"].total_visits
    x1, x2 = totals["v1"].visits_depth_1, totals["v2"].visits_depth_1
    p1, p2, p = x1 / n1, x2 / n2, (x1 + x2) / (n1 + n2)
    z = (p2 - p1) / (p * (1 - p) * (1 / n1 + 1 / n2)) ** 0.5
    assert rows["bounce_rate"].z_score == pytest.approx(z)
    assert rows["bounce_rate"].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert set(rows) == {"new_user_rate", "bounce_rate", "deep_visits_rate"}


def by_version(row):
    return row.version


def test_results_do_not_depend_on_partitioning(spark, sf):
    visits, hits = read_table(spark, sf, "visit_log"), read_table(spark, sf, "hit_log")
    a = site.site_metrics(visits, hits, with_goals=True).collect()
    b = site.site_metrics(visits.repartition(13), hits.repartition(5, "url"), with_goals=True).collect()
    for x, y in zip(sorted(a, key=by_version), sorted(b, key=by_version)):
        for f in x.__fields__:
            assert x[f] == (pytest.approx(y[f]) if isinstance(y[f], float) else y[f])
    for r in a:
        assert r.visits_depth_1 + r.visits_depth_2plus == r.total_visits
        assert r.bounce_rate + r.deep_visits_rate == pytest.approx(100)


def test_goal_conversion_changes(spark, sf):
    from webdelta.plans import goal_jobs
    rates = {(r.version, r.goal_id): r for r in goal_jobs.goal_conversion_rates_job(spark, sf).collect()}
    changes = {r.goal_id: r for r in goal_jobs.goal_conversion_changes_job(spark, sf).collect()}
    common = {g for v, g in rates if v == "v1"} & {g for v, g in rates if v == "v2"}
    assert set(changes) == common
    for g, row in changes.items():
        a, b = rates[("v1", g)], rates[("v2", g)]
        x1, n1, x2, n2 = a.converting_visits, a.visits, b.converting_visits, b.visits
        p = (x1 + x2) / (n1 + n2)
        z = (x2 / n2 - x1 / n1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        assert row.z_score == pytest.approx(z)
        assert row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
        assert row.is_significant == (row.p_value < 0.05)
        assert (row.v1_rate, row.v2_rate) == (pytest.approx(a.conversion_rate), pytest.approx(b.conversion_rate))


def test_page_verdict_matches_brute_force(spark, sf):
    from webdelta.operators import compare as cmp_ops, insights
    from webdelta.sources.schemas import PAGE_MEASURES
    pages = read_table(spark, sf, "page_stats")
    cmp = cmp_ops.compare_page_stats(pages, [m for m, _ in PAGE_MEASURES])
    up = down = 0
    per_metric = {}
    for r in cmp.where("is_significant").collect():
        lower_better = r.metric in insights.PAGE_LOWER_IS_BETTER
        if r.v2_value == r.v1_value:
            continue
        better = (r.v2_value < r.v1_value) if lower_better else (r.v2_value > r.v1_value)
        up, down = up + better, down + (not better)
        ups, downs = per_metric.get(r.metric, (0, 0))
        per_metric[r.metric] = (ups + better, downs + (not better))
    verdict = insights.page_verdict(cmp).collect()[0]
    assert (verdict.improvements, verdict.regressions) == (up, down)
    assert verdict.winning_version == ("v2" if up > down else "v1" if up < down else "tie")
    best = min(per_metric.items(), key=lambda kv: (-kv[1][0], kv[0]))[0]
    assert f"most improved measure: {best};" in verdict.reason


def test_metric_insights_follow_direction(spark, sf):
    rows = report_jobs.metric_insight_text_job(spark, sf).collect()
    for r in rows:
        rose = r.version_b > r.version_a
        assert (" rose " in r.insight) == rose
        lower_better = r.metric in ("bounce_rate", "visits_depth_1")
        assert r.direction == ("regression" if rose == lower_better else "improvement")
        assert (r.solution == "Keep the change and watch the metric in the next release.") == (
            r.direction != "regression")


def test_command_line_runner(spark, sf, fresh_dir):
    from webdelta.plans import run
    from webdelta.session import OUTPUT_DIR_CONF
    before = spark.conf.get(OUTPUT_DIR_CONF)
    try:
        result = os.path.join(fresh_dir, "result")
        assert run.main(["top_pages", "--data-dir", sf, "--out-dir", fresh_dir,
                         "--conf", "spark.webdelta.topPages=3", "--result", result]) == 0
        rows = spark.read.parquet(result).collect()
        assert sorted({r.version for r in rows}) == ["v1", "v2"] and len(rows) == 6
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)
        spark.conf.unset("spark.webdelta.topPages")
    assert len(run.available_jobs()) >= 74
