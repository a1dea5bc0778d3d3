"""Page addresses, false-alarm control, date-range users and bootstrap intervals against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from webdelta.operators.drivers import goal_change_intervals
from webdelta.operators.history import daily_users, shared_users, users_by_date_range
from webdelta.operators.pages import adjusted_p_values, page_address
from webdelta.plans import report_jobs
from webdelta.session import output_dir
from webdelta.sources.schemas import VISIT_LOG
from webdelta.sources.tables import read_table

from tests.fixtures import visit


def plain_address(url):
    if not re.match("https?://", url, re.I):
        return url
    scheme, rest = url.split("#")[0].split("://", 1)
    host = re.match("[^/?]*", rest)[0]
    path, mark, query = rest[len(host):].partition("?")
    left = "&".join(p for p in query.split("&") if not p.lower().startswith("utm_"))
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    text = f"https://{host}{path or '/'}" + ("?" + left if left else "")
    text = "".join(c if ord(c) < 128 else "".join(f"%{b:02X}" for b in c.encode()) for c in text)
    return re.sub("%[0-9a-fA-F]{2}", lambda m: m[0].upper(), text)


def test_page_address(spark, odd):
    urls = ["HTTP://Shop.Example.com", "https://shop.example.com?a=1", "http://shop.example.com/Ä%c3%a4?UTM_x=1&b=%2f&&utm_y#top",
            "https://x.example/?utm_a=1", "https://x.example/a?b?c=1", "ftp://X.example/É", "", "https://", "http://É.example/%zz%4", "http://a/\n?x"]
    urls += [r[0] for r in read_table(spark, odd, "hit_log").select("url").where("url is not null").distinct().limit(500).collect()]
    page = page_address(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", page.alias("page"))
    assert [r["page"] for r in rows.collect()] == [plain_address(u) for u in urls]
    assert rows.select("page", page_address(F.col("page")).alias("again")).where("page <> again").isEmpty()


def test_adjusted_p_values(spark):
    rng = np.random.default_rng(6)
    p = np.concatenate([rng.random(300), rng.random(60) / 1000, np.repeat(0.01, 25), [0.0, 1.0]])
    order = np.argsort(p, kind="stable")
    want = np.empty(len(p))
    want[order] = np.minimum.accumulate((p[order] * len(p) / np.arange(1, len(p) + 1))[::-1])[::-1]
    tests = spark.createDataFrame([(i, float(x)) for i, x in enumerate(p)] + [(-1, None)], "id long, p_value double").repartition(7)
    got = {r["id"]: r["q_value"] for r in adjusted_p_values(tests).collect()}
    assert got.pop(-1) is None and np.allclose([got[i] for i in range(len(p))], want)
    assert adjusted_p_values(tests.limit(0)).count() == 0


def test_users_of_date_ranges(spark):
    rng = np.random.default_rng(1)
    rows = [(v, dt.datetime(2024, 3, int(d), 5), int(c)) for v, n in (("v1", 60), ("v2", 40_000))
            for d, c in zip(rng.integers(1, 7, n), rng.integers(0, n, n))] + [("v1", None, 5), ("v1", dt.datetime(2024, 3, 30), None)]
    daily = daily_users(spark.createDataFrame(rows, "version string, hit_ts timestamp_ntz, client_id long"))
    got = {tuple(r)[:3]: r["users_estimate"] for r in users_by_date_range(daily).collect()}
    days = [dt.date(2024, 3, d) for d in range(1, 7)]
    users = {v: {d: {c for w, t, c in rows if w == v and t and t.date() == d and c is not None} for d in days} for v in ("v1", "v2")}
    assert len(got) == 2 * 21
    for (v, by_day), (a, b) in itertools.product(users.items(), itertools.combinations_with_replacement(days, 2)):
        exact = len(set().union(*[own for d, own in by_day.items() if a <= d <= b]))
        assert got[v, a, b] == pytest.approx(exact, rel=0.0 if exact < 100 else 0.05)
    both = len(set().union(*users["v1"].values()) & set().union(*users["v2"].values()))
    assert shared_users(daily, "v1", "v2").first()[0] == pytest.approx(both, abs=12)


def test_goal_intervals_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(9)
    depths = {"v1": rng.integers(1, 30, 80), "v2": rng.integers(1, 12, 50)}
    rows = [visit(v, 100 * i + (v == "v2"), json.dumps([1] * int(n)), 0, str(int(n) ** 2), None, None, "[7]" if i % 2 else "[]")
            for v, own in depths.items() for i, n in enumerate(own)]
    visits = spark.createDataFrame(rows + rows[:20], VISIT_LOG)
    got = {r["metric"]: r for r in goal_change_intervals(visits.repartition(3)).collect()}
    again = {r["metric"]: r for r in goal_change_intervals(visits.coalesce(1)).collect()}
    for metric, power in (("avg_steps", 1), ("avg_duration_sec", 2)):
        means = {}
        for v, own in depths.items():
            copies = np.array([2 if v == "v1" and i < 20 else 1 for i in range(len(own))]) * (np.arange(len(own)) % 2)
            drawn = rng.integers(0, len(own), (20_000, len(own)))
            means[v] = (copies * own.astype(float) ** power)[drawn].sum(1) / copies[drawn].sum(1)
        low, high = np.quantile(means["v2"] - means["v1"], [0.025, 0.975])
        row = got[metric]
        assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)
        assert (row["visits1"], row["visits2"]) == (40, 25) and row["low"] == pytest.approx(again[metric]["low"])


def test_broken_report_files_are_named(spark, tmp_path):
    # File contents made up for the test; most are deliberately broken.
    files = {"good.json": b'{\n "analysis": [\n {"metric": "a", "version_a": 1}, 3]}', "goals.json": b'{"analysis": [{"goal_id": 1, "metrics": [{}, {}]}]}',
             "none.json": b'{"x": 1}', "cut.json": b'{"analysis": [', "empty.json": b"", "bytes.json": b'{"analysis": ["\xff"]}'}
    for name, body in files.items():
        (tmp_path / name).write_bytes(body)
    spark.conf.set(report_jobs.REPORT_FILES_CONF, str(tmp_path))
    rows = {tuple(r) for r in report_jobs.import_report_files_job(spark, "").collect()}
    spark.conf.unset(report_jobs.REPORT_FILES_CONF)
    assert rows == {("good.json", "loaded", 1), ("goals.json", "loaded", 2), ("none.json", "no_analysis", 0),
                    ("cut.json", "broken", 0), ("empty.json", "broken", 0), ("bytes.json", "broken", 0)}
    kept = spark.read.parquet(os.path.join(output_dir(spark), "report_file_quarantine"))
    assert {r["file_name"]: r["text"] for r in kept.collect()}["cut.json"] == '{"analysis": ['


def test_drift_of_saved_goal_values(spark):
    from webdelta.operators.reports import goal_report_drift
    body = json.dumps({"analysis": [{"goal_id": "7", "metrics": [{"metric": "avg_steps", "version_a": 2, "version_b": 0}, {"metric": "other"}]}, {"metric": "x"}]})
    reports = spark.createDataFrame([(1, "goals", None, body)], "report_id long, kind string, created_at timestamp_ntz, body string")
    stats = spark.createDataFrame([("v1", 7, 3.0, None), ("v2", 7, 6.0, 1.0), ("v1", None, 9.0, 9.0)],
                                  "version string, goal_id long, avg_steps double, avg_duration_sec double")
    rows = [tuple(r) for r in goal_report_drift(reports, stats).orderBy("metric_no").collect()]
    assert rows == [(1, 1, 1, None, 7, "avg_steps", 2.0, 0.0, None, 3.0, 6.0, 100.0, 50.0, 100.0),
                    (1, 1, 2, None, 7, "other", None, None, None, None, None, None, None, None)]


def test_an_empty_export_clears_its_version_only(spark, odd, tmp_path):
    from webdelta.sources.sinks import replace_versions
    table = str(tmp_path / "visits")
    rows = spark.createDataFrame([("v1", 1), ("v3", 2), ("v3", 3)], "version string, n int")
    replace_versions(rows, table)
    assert replace_versions(rows.limit(0), table, ["v3"]).count() == 0
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(table).select("version", "n").collect()] == [("v1", 1)]
    assert replace_versions(rows.where("n = 3"), table).count() == 1
