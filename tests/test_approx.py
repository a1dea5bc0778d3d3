"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from webdelta.functions.parsing import matches_at_start, parse_duration
from webdelta.operators import approx
from webdelta.plans.settings import SHOP_SITE_PATTERN
from webdelta.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    folder = os.path.join(data_root(), request.param)
    return read_table(spark, folder, "visit_log"), read_table(spark, folder, "hit_log")


def check_distinct(estimates, exact):
    assert set(estimates) == set(exact)
    for key, true in exact.items():
        if true < 100:
            assert estimates[key] == true, key
        else:
            assert abs(estimates[key] - true) <= 0.05 * true, key


def test_approx_unique_users(tables):
    _, hits = tables
    est = {(r.version, r.day): r.users_estimate for r in approx.approx_unique_users(hits).collect()}
    exact = {(r.version, r.day): r.n for r in hits.groupBy("version", F.to_date("hit_ts").alias("day"))
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    check_distinct(est, exact)


def test_approx_url_reach(tables):
    _, hits = tables
    est = {(r.version, r.url): r.users_estimate
           for r in approx.approx_url_reach(hits, SHOP_SITE_PATTERN).collect()}
    site = hits.where(matches_at_start("url", SHOP_SITE_PATTERN))
    exact = {(r.version, r.url): r.n for r in site.groupBy("version", "url")
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    check_distinct(est, exact)


def test_approx_distinct_large_groups(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919).alias("v"))
    est = {r.g: r.e for r in approx.approx_distinct(df, ["g"], "v", "e").collect()}
    for g, e in est.items():
        true = len(range(g, 200_000, 3))
        assert abs(e - true) <= 0.05 * true


@pytest.mark.parametrize("support,error", [(0.01, 0.005), (0.2, 0.1)])
def test_approx_top_pages(tables, support, error):
    _, hits = tables
    check_top_pages(hits, support, error)


def test_approx_top_pages_with_more_urls_than_tracked(spark):
    rare = spark.range(0, 60_000).select(F.concat(F.lit("/rare/"), "id").alias("url"))
    common = spark.range(0, 3_000).select(F.concat(F.lit("/common/"), F.col("id") % 3).alias("url"))
    hits = rare.union(common).select(F.lit("v1").alias("version"), "url", F.lit(1).alias("page_view_id"))
    check_top_pages(hits.repartition(7), 0.01, 0.005)
    assert approx.approx_top_pages(hits).count() == 3


def check_top_pages(hits, support, error):
    pv = hits.where(F.col("page_view_id").isNotNull())
    n = {r.version: r.n for r in pv.groupBy("version").agg(F.count(F.lit(1)).alias("n")).collect()}
    true = {(r.version, r.url): r.c for r in pv.groupBy("version", "url").agg(F.count(F.lit(1)).alias("c")).collect()}
    est = {(r.version, r.url): r.views_estimate for r in approx.approx_top_pages(hits, support, error).collect()}
    for (version, url), c in true.items():
        if c >= support * n[version]:
            assert (version, url) in est
        if c < (support - error) * n[version]:
            assert (version, url) not in est
    for key, e in est.items():
        assert abs(e - true[key]) <= error * n[key[0]]


def test_duration_quantiles(tables):
    visits, _ = tables
    got = {(r.version, r.q): r.duration_sec for r in approx.duration_quantiles(visits).collect()}
    values = {}
    for r in visits.select("version", parse_duration("duration_sec").alias("d")).collect():
        if r.d is not None:
            values.setdefault(r.version, []).append(r.d)
    for (version, q), d in got.items():
        xs = sorted(values[version])
        n = len(xs)
        lo = sum(1 for x in xs if x < d)
        hi = sum(1 for x in xs if x <= d)
        # Some rank held by the value lies within 0.01 n of q n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (version, q)


def test_duration_quantiles_empty_version(spark, tmp_path):
    from tests.fixtures import EDGE_VISITS, write_folder
    rows = [r[:9] + (None,) + r[10:] for r in EDGE_VISITS]
    folder = write_folder(spark, str(tmp_path), visits=rows)
    got = approx.duration_quantiles(read_table(spark, folder, "visit_log")).collect()
    assert len(got) == 6 and all(r.duration_sec is None for r in got)
