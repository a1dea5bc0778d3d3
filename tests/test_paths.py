"""Chances of reaching a goal against a direct solution of the same equations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from webdelta.operators.journeys import pages_in_order
from webdelta.operators.paths import page_goal_probability
from webdelta.plans.journey_jobs import page_goal_probability_job
from webdelta.sources.schemas import HIT_LOG, VISIT_LOG

from tests.compare_util import duck
from tests.fixtures import hit, visit


def solved(paths):
    """{url: (views, probability)} of visits given as (urls, converts)."""
    moves = defaultdict(Counter)
    for urls, converts in paths:
        for here, following in zip(urls, [*urls[1:], converts]):
            moves[here][following] += 1
    place = {url: i for i, url in enumerate(moves)}
    links, goals = np.eye(len(place)), np.zeros(len(place))
    for url, targets in moves.items():
        for target, n in targets.items():
            if isinstance(target, bool):
                goals[place[url]] += target * n / targets.total()
            else:
                links[place[url], place[target]] -= n / targets.total()
    chance = np.linalg.solve(links, goals)
    return {url: (moves[url].total(), chance[i]) for url, i in place.items()}


def check(rows, want):
    got = {(r["version"], r["url"]): r for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for key, (views, chance) in want.items():
        assert got[key]["views"] == views
        assert got[key]["goal_probability"] == pytest.approx(chance, rel=1e-3, abs=1e-12)


def frames(spark, paths_of):
    """Visits and hits, made up for the test, with repeated rows and an id that was not exported."""
    visits, hits, watch = [], [], 0
    for version, paths in paths_of.items():
        for number, (urls, converts) in enumerate(paths):
            ids = list(range(watch, watch + len(urls)))
            watch += len(urls)
            hits += [hit(version, i, i, url, 1) for i, url in zip(ids, urls)]
            visits.append(visit(version, number, str(ids[:1] + [10**9] + ids[1:]), 0, "1", None, None, "[5]" if converts else "[]"))
    return spark.createDataFrame(visits + visits[:5], VISIT_LOG), spark.createDataFrame(hits + hits[:5], HIT_LOG)


def test_rare_goals_loops_and_dead_ends(spark):
    rng = np.random.default_rng(3)
    loops = [(list(rng.choice(["a", "b", "c", "d"], 60)), bool(i % 40 == 0)) for i in range(80)]
    chain = [([f"p{i}" for i in range(9)], True), (["p0", "p0", "lost", "lost"], False), (["lost"], False)]
    paths = {"v1": [([str(u) for u in urls], c) for urls, c in loops], "v2": chain}
    want = {(v, url): value for v, p in paths.items() for url, value in solved(p).items()}
    assert want["v2", "lost"][1] == 0
    rows = page_goal_probability(*frames(spark, paths)).collect()
    check(rows, want)


def test_pages_are_spread_over_all_partitions_and_copies_count_once(spark):
    visits, hits = frames(spark, {"v1": [(["a", "b"], False)] * 200})
    pages = pages_in_order(visits, hits.hint("merge"))  # joined like an export too large to broadcast
    rows = pages.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in rows) == 400
    # Only the visits are aggregated: the hits of a large export would not fit in a task's table.
    assert pages._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1


def test_job_on_exports(spark, odd, sf001):
    for folder in (odd, sf001):
        con, paths = duck(folder), defaultdict(list)
        steps = con.execute("""
            WITH latest AS (
                SELECT *, json_valid(watch_ids) AND json_type(watch_ids) = 'ARRAY' AS listed,
                       coalesce(CASE WHEN json_valid(goal_ids) THEN json_array_length(goal_ids) > 0 END, false) AS converts
                FROM visit_log QUALIFY row_number() OVER (PARTITION BY version, visit_id ORDER BY loaded_at DESC) = 1),
            ids AS (SELECT version, visit_id, converts, unnest(json_extract_string(watch_ids, '$[*]')) AS id,
                           generate_subscripts(json_extract_string(watch_ids, '$[*]'), 1) AS place FROM latest WHERE listed),
            urls AS (SELECT DISTINCT version, watch_id::VARCHAR AS id, coalesce(url, 'unknown') AS url FROM hit_log)
            SELECT version, list(url ORDER BY place), any_value(converts)
            FROM ids JOIN urls USING (version, id) GROUP BY version, visit_id""").fetchall()
        for version, urls, converts in steps:
            paths[version].append((urls, converts))
        want = {(v, url): value for v, p in paths.items() for url, value in solved(p).items()}
        result = page_goal_probability_job(spark, folder)
        check(result.collect(), want)
        for version, p in paths.items():  # over first pages, the mean chance is the share of visits that convert
            chance = {r["url"]: r["goal_probability"] for r in result.where(F.col("version") == version).collect()}
            assert np.mean([chance[urls[0]] for urls, _ in p]) == pytest.approx(np.mean([c for _, c in p]), rel=1e-3)
