"""Small hand-built export folders for tests.

All rows here are made up for the tests.  ``A``-``D`` are pages of the site
``https://shop.example.com``; ``X`` is a page of another host.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from webdelta.sources.schemas import GOAL_CATALOG, HIT_LOG, METRIC_UNITS, REPORT_LOG, VISIT_LOG

SITE = r"^https?://shop[.]example[.]com"
A, B, C, D = (f"https://shop.example.com/{p}" for p in "abcd")
X = "https://other.example.org/x"
DAY = dt.date(2024, 3, 5)
TS = dt.datetime(2024, 3, 5, 12, 0, 0)


def visit(version, visit_id, watch_ids, is_new, duration, start, end, goals, client=1,
          counter=7, loaded=TS):
    return (visit_id, version, counter, client, watch_ids, is_new, DAY, TS, TS, duration,
            start, end, goals, loaded)


EDGE_VISITS = [
    visit("v1", 1, "[1]", 1, "0", A, A, "[]"),
    visit("v1", 2, "[2,3,4]", 0, "120", A, B, "[10,20]"),
    visit("v1", 3, "[5,6]", 1, "60", B, C, "[10,10]"),
    visit("v1", 4, "[]", 0, None, None, None, "[30]"),
    visit("v1", 5, None, 0, "20", X, B, None),
    visit("v1", 6, "[7]", 1, "0", D, D, "[]"),
    visit("v2", 11, "[11]", 1, "0", A, A, "[10]"),
    visit("v2", 12, "[12,13]", 1, "30", A, B, "[20,40]"),
]


def hit(version, watch_id, page_view_id, url, client):
    return (watch_id, version, page_view_id, url, TS, client, TS)


EDGE_HITS = [
    hit("v1", 1, 1, A, 100), hit("v1", 2, 2, A, 101), hit("v1", 3, 3, B, 101),
    hit("v1", 4, None, B, 101), hit("v1", 5, 5, B, 102), hit("v1", 6, 6, C, 102),
    hit("v1", 7, 7, X, None), hit("v1", 8, 8, A, 100),
    hit("v2", 11, 11, A, 200), hit("v2", 12, 12, A, 201), hit("v2", 13, 13, B, 201),
]

UNITS = [("bounce_rate", "%"), ("total_visits", "visits"), ("avg_steps", "pages"),
         ("avg_duration_sec", "s"), ("unique_users", "users")]


def write_folder(spark: SparkSession, folder: str, visits=None, hits=None, reports=None,
                 catalog=None, units=None) -> str:
    """Write the given rows as an export folder (``<table>.parquet`` per table)."""
    tables = {"visit_log": (visits, VISIT_LOG), "hit_log": (hits, HIT_LOG),
              "report_log": (reports, REPORT_LOG), "goal_catalog": (catalog, GOAL_CATALOG),
              "metric_units": (units, METRIC_UNITS)}
    for name, (rows, schema) in tables.items():
        if rows is not None:
            (spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite")
             .parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
