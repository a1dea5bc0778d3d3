"""Site, URL and goal metrics on a hand-sized fixture with every edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from webdelta.operators import goals, site
from webdelta.sources.tables import read_table
from tests.fixtures import A, B, EDGE_HITS, EDGE_VISITS, write_folder


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    write_folder(spark, folder, visits=EDGE_VISITS, hits=EDGE_HITS)
    return read_table(spark, folder, "visit_log"), read_table(spark, folder, "hit_log")


def by_version(df):
    return {r["version"]: r.asDict() for r in df.collect()}


def test_site_metrics(edge):
    visits, hits = edge
    m = by_version(site.site_metrics(visits, hits, with_goals=True))
    v1, v2 = m["v1"], m["v2"]
    assert (v1["total_visits"], v1["total_hits"], v2["total_visits"], v2["total_hits"]) == (6, 8, 2, 3)
    assert (v1["unique_users"], v2["unique_users"]) == (4, 2)  # a NULL client counts once
    assert (v1["new_users"], v1["new_user_rate"], v2["new_users"], v2["new_user_rate"]) == (3, 50, 2, 100)
    # An empty or NULL hit list is not a bounce: it counts as depth 2+.
    assert (v1["visits_depth_1"], v1["visits_depth_2plus"], v2["visits_depth_1"], v2["visits_depth_2plus"]) == (2, 4, 1, 1)
    assert v1["bounce_rate"] == pytest.approx(100 / 3)
    assert v1["user_engagement"] == v1["deep_visits_rate"] == pytest.approx(200 / 3)
    assert v1["pages_per_visit"] == v1["avg_pages"] == pytest.approx(8 / 6)
    assert (v1["hits_per_user"], v1["visits_per_user"]) == (2, 1.5)
    assert (v2["hits_per_user"], v2["visits_per_user"]) == (1.5, 1)
    # Duration: NULL counts as 0 over all visits (a plain mean would give 40).
    assert v1["session_duration_sec"] == pytest.approx(200 / 6)
    assert v2["session_duration_sec"] == 15
    assert (v1["top_landing_page"], v1["top_exit_page"]) == (A, B)
    assert (v2["top_landing_page"], v2["top_exit_page"]) == (A, A)  # exits tie: smallest URL
    assert (v1["top_pages_count"], v2["top_pages_count"]) == (6, 3)
    assert (v1["goal_visits_total"], v1["goal_avg_steps"], v1["goal_avg_duration_sec"]) == (5, 2, 90)
    assert v2["goal_visits_total"] == 3
    assert v2["goal_avg_steps"] == pytest.approx(5 / 3)
    assert v2["goal_avg_duration_sec"] == 20


def test_goal_stats(edge):
    visits, _ = edge
    stats = {(r.version, r.goal_id): (r.avg_steps, r.avg_duration_sec)
             for r in goals.goal_stats(visits).collect()}
    assert stats[("v1", 10)] == (pytest.approx(7 / 3), 80)
    assert stats[("v1", 20)] == (3, 120)
    assert stats[("v1", 30)] == (0, None)
    assert stats[("v2", 10)] == (1, 0)
    assert stats[("v2", 20)] == (2, 30)
    assert stats[("v2", 40)] == (2, 30)
    common = goals.common_goal_stats(goals.goal_stats(visits))
    assert sorted((r.version, r.goal_id) for r in common.collect()) == [
        ("v1", 10), ("v1", 20), ("v2", 10), ("v2", 20)]
    assert sorted(r.goal_id for r in goals.common_goals(visits).collect()) == [10, 20]
    cov = {r.version: (r.goals_count, r.goal_ids) for r in goals.goal_coverage(visits).collect()}
    assert cov == {"v1": (3, [10, 20, 30]), "v2": (3, [10, 20, 40])}


def test_key_metrics_missing_version_gives_zero(edge):
    visits, hits = edge
    wide = site.site_metrics(visits.where(F.col("version") == "v1"), hits)
    rows = {r.metric: (r.v1, r.v2) for r in site.key_metrics(wide).collect()}
    assert len(rows) == 10
    assert rows["total_visits"] == (6.0, 0.0)


def test_rate_tests_keep_rows_when_a_version_is_missing(edge):
    from webdelta.operators.compare import rate_tests
    visits, _ = edge
    totals = site.visit_totals(visits.where(F.col("version") == "v1"))
    rows = {r.metric: r for r in rate_tests(totals, {"bounce_rate": "visits_depth_1",
                                                     "new_user_rate": "new_users"}).collect()}
    assert set(rows) == {"bounce_rate", "new_user_rate"}
    assert rows["bounce_rate"].p1 == pytest.approx(1 / 3)
    assert all(r.p2 is None and r.z_score is None and r.p_value is None for r in rows.values())
