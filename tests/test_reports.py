"""Saved-response checks, report items, grades and golden comparison values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from webdelta.operators import compare, goals, reports
from tests.fixtures import UNITS

# Metric values of a saved two-version report: (metric, baseline, candidate, change in percent).
GOLDEN_METRICS = [
    ("unique_users", 466010, 669032, 43.56601789661166),
    ("new_users", 460069, 669254, 45.468179773034045),
    ("new_user_rate", 37.01505482233829, 46.73975974126197, 26.272296409121875),
    ("bounce_rate", 7.550984613701239, 9.687032299652273, 28.288333180750787),
    ("visits_depth_1", 93853, 138706, 47.79069395757195),
    ("hits_per_user", 12.626274114289393, 9.700124956653791, -23.17508024258734),
    ("top_pages_count", 1090504, 1946722, 78.51580553578896),
]
GOLDEN_SEVERITY = {"unique_users": "serious", "new_users": "serious", "new_user_rate": "minor",
                   "bounce_rate": "minor", "visits_depth_1": "serious", "hits_per_user": "minor",
                   "top_pages_count": "critical"}

# Goal means of a saved report: goal -> (steps a, steps b, change), (duration a, b, change).
GOLDEN_GOALS = {
    225392702: ((36.61, 28.91, -21.01), (1263.18, 988.53, -21.74)),
    225392736: ((36.54, 21.79, -40.38), (1259.41, 640.75, -49.12)),
    94939123: ((45.61, 33.18, -27.27), (1134.99, 750.31, -33.89)),
    94939720: ((47.83, 38.41, -19.7), (1307.13, 947.58, -27.51)),
}

WHEN = dt.datetime(2024, 5, 1)


def metrics_body(items, pretty=False, ascii_only=True):
    return json.dumps({"analysis": items}, indent=2 if pretty else None, ensure_ascii=ascii_only)


def golden_items():
    return [{"metric": m, "unit": "u", "version_a": a, "version_b": b, "relative_change": c,
             "insight": "Рост", "solution": "fix"} for m, a, b, c in GOLDEN_METRICS]


# Made-up saved responses covering the shapes a model returns.
RESPONSES = [
    (1, "metrics", metrics_body(golden_items())),
    (2, "metrics", metrics_body(golden_items()[:2], pretty=True, ascii_only=False)),
    (3, "metrics", "```json\n" + metrics_body(golden_items()[:1]) + "\n```"),
    (4, "metrics", metrics_body(golden_items()[:1])[:-5]),
    (5, "metrics", ""),
    (6, "metrics", None),
    (7, "metrics", "The bounce rate went up."),
    (8, "metrics", json.dumps({"summary": "nothing"})),
    (9, "metrics", json.dumps({"analysis": [
        {"metric": "bounce_rate", "version_a": "7.5", "version_b": "n/a", "relative_change": None},
        "not an item",
        {"metric": 5, "unit": "%", "version_a": 0, "version_b": 2, "insight": True}]})),
    (10, "goals", json.dumps({"analysis": [{"goal_id": "42", "goal_name": "x", "metrics": []}]})),
    (11, "metrics", "  \n" + json.dumps({"analysis": []}) + "\n\t"),
    (12, "metrics", json.dumps({"analysis": "[1, 2]"})),
    (13, "metrics", json.dumps({"analysis": [1]}) + " trailing"),
    (14, "metrics", json.dumps([{"analysis": [1]}])),
    (15, "metrics", "1],[2"),
    (16, "metrics", json.dumps({"analysis": []}) + " " + json.dumps({"analysis": []})),
]


@pytest.fixture(scope="module")
def report_log(spark):
    return spark.createDataFrame([(i, k, WHEN, b) for i, k, b in RESPONSES],
                                 "report_id bigint, kind string, created_at timestamp_ntz, body string")


def test_validate_responses(report_log):
    got = {r.report_id: (r.is_valid, r.has_analysis, r.n_items)
           for r in reports.validate_responses(report_log).collect()}
    assert got == {
        1: (True, True, 7), 2: (True, True, 2), 3: (False, None, None), 4: (False, None, None),
        5: (False, None, None), 6: (False, None, None), 7: (False, None, None),
        8: (True, False, 0), 9: (True, True, 3), 10: (True, True, 1), 11: (True, True, 0),
        12: (True, False, 0), 13: (False, None, None), 14: (True, False, 0),
        15: (False, None, None), 16: (False, None, None),
    }


def test_report_items_typing(report_log):
    items = reports.report_items(reports.validate_responses(report_log), "metrics")
    rows = {(r.report_id, r.item_no): r for r in items.collect()}
    assert len([k for k in rows if k[0] == 1]) == 7
    assert len([k for k in rows if k[0] == 2]) == 2
    assert rows[(2, 1)].insight == "Рост"
    odd = rows[(9, 1)]
    assert (odd.metric, odd.version_a, odd.version_b, odd.relative_change) == ("bounce_rate", 7.5, None, None)
    assert (9, 2) not in rows  # a string element keeps its number but gives no row
    third = rows[(9, 3)]
    assert (third.metric, third.unit, third.version_a, third.version_b, third.insight) == (None, "%", 0.0, 2.0, None)
    assert not [k for k in rows if k[0] == 10]  # goals reports are another kind


def test_grades_and_summary(report_log):
    items = reports.report_items(reports.validate_responses(report_log), "metrics")
    graded = reports.grade_items(items).where("report_id = 1")
    rows = {r.metric: r for r in graded.collect()}
    assert {m: r.severity for m, r in rows.items()} == GOLDEN_SEVERITY
    assert rows["hits_per_user"].sign == "-" and rows["unique_users"].sign == "+"
    assert rows["visits_depth_1"].label == "Visits Depth 1"
    summary = reports.severity_summary(graded).collect()[0]
    assert (summary.total_metrics, summary.significant_changes, summary.critical_issues) == (7, 3, 1)
    zero = reports.grade_items(items).where("report_id = 9 and item_no = 3").collect()[0]
    assert (zero.abs_change, zero.severity, zero.sign) == (None, None, "+")


def test_metric_change_reproduces_saved_report(spark):
    rows = [(m, "v1", float(a)) for m, a, _, _ in GOLDEN_METRICS] + \
           [(m, "v2", float(b)) for m, _, b, _ in GOLDEN_METRICS]
    df = spark.createDataFrame(rows, "metric string, version string, value double")
    wide = df.groupBy("version").pivot("metric").agg(F.first("value"))
    got = {r.metric: r.change_percent for r in compare.compare_site_metrics(wide).collect()}
    assert got == {m: c for m, _, _, c in GOLDEN_METRICS}


@pytest.fixture(scope="module")
def golden_goal_cmp(spark):
    rows = []
    for goal, ((sa, sb, _), (da, db, _)) in GOLDEN_GOALS.items():
        rows += [("v1", goal, sa, da), ("v2", goal, sb, db)]
    rows.append(("v1", 7, 0.0, 10.0))  # a goal in one version only is not compared
    stats = spark.createDataFrame(rows, "version string, goal_id bigint, avg_steps double, avg_duration_sec double")
    return compare.compare_goal_stats(stats)


def test_goal_changes(golden_goal_cmp):
    got = {(r.goal_id, r.metric): r.change_percent for r in golden_goal_cmp.collect()}
    assert len(got) == 8
    for goal, ((_, _, sc), (_, _, dc)) in GOLDEN_GOALS.items():
        assert got[(goal, "avg_steps")] == pytest.approx(sc, abs=0.03)
        assert got[(goal, "avg_duration_sec")] == pytest.approx(dc, abs=0.03)


def test_significant_goals_and_goal_report(spark, golden_goal_cmp):
    nested = compare.significant_goal_metrics(golden_goal_cmp).collect()
    assert len(nested) == 4 and sum(len(r.metrics) for r in nested) == 7
    units = spark.createDataFrame(UNITS, "metric string, unit string")
    catalog = spark.createDataFrame([(225392702, "Order", None), (225392702, "Basket", "b")],
                                    "goal_id bigint, goal_name string, goal_description string")
    labels = goals.label_goals(golden_goal_cmp.select("goal_id").distinct(), catalog)
    report = {r.goal_id: r for r in reports.goals_report(golden_goal_cmp, labels, units).collect()}
    assert sum(len(r.metrics) for r in report.values()) == 8
    assert report[225392702].goal_name == "Basket" and report[94939720].goal_name is None
    assert [m.metric for m in report[94939123].metrics] == ["avg_duration_sec", "avg_steps"]
    assert report[94939123].metrics[1].unit == "pages"


def test_analysis_document_round_trip(spark, golden_goal_cmp):
    units = spark.createDataFrame(UNITS, "metric string, unit string")
    items = reports.metrics_report(compare.significant_only(
        golden_goal_cmp.where("goal_id = 225392702").drop("goal_id")), units)
    doc = json.loads(reports.analysis_document(items).collect()[0].document)
    assert sorted(i["metric"] for i in doc["analysis"]) == ["avg_duration_sec", "avg_steps"]
    assert set(doc["analysis"][0]) == {"metric", "unit", "version_a", "version_b", "relative_change"}


def test_report_document_round_trip(spark, tmp_path, golden_goal_cmp):
    from webdelta.sources.sinks import read_report, write_document
    units = spark.createDataFrame(UNITS, "metric string, unit string")
    items = reports.metrics_report(compare.significant_only(
        golden_goal_cmp.where("goal_id = 225392736").drop("goal_id")), units)
    path = str(tmp_path / "report")
    write_document(reports.analysis_document(items), "document", path)
    back = read_report(spark, path, "metric string, unit string, version_a double, "
                                    "version_b double, relative_change double")
    assert sorted(tuple(r)[1:] for r in back.collect()) == sorted(tuple(r) for r in items.collect())
    assert [r.item_no for r in back.orderBy("item_no").collect()] == [1, 2]


def test_summary_table(report_log):
    items = reports.report_items(reports.validate_responses(report_log), "metrics")
    rows = {r.metric: r for r in reports.summary_table(reports.grade_items(items)
                                                       .where("report_id = 1")).collect()}
    assert rows["unique_users"].version_a_text == "466010.00"
    assert rows["unique_users"].change_text == "+43.6%"
    assert rows["hits_per_user"].change_text == "-23.2%"
    assert rows["top_pages_count"].severity == "critical"


def test_read_versioned(spark, tmp_path):
    import os
    from webdelta.sources.tables import read_versioned, select_versions
    from tests.fixtures import EDGE_VISITS, write_folder
    for version in ("v1", "v2"):
        write_folder(spark, str(tmp_path / version),
                     visits=[r for r in EDGE_VISITS if r[1] == version])
    df = read_versioned(spark, {v: os.path.join(str(tmp_path / v), "visit_log.parquet")
                                for v in ("v1", "v2")}, "visit_log")
    assert sorted((r.version, r.visit_id) for r in df.collect()) == sorted(
        (r[1], r[0]) for r in EDGE_VISITS)
    assert select_versions(df, ["v2"]).count() == 2
