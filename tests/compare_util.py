"""Helpers to compare Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["visit_log", "hit_log", "page_stats", "report_log", "goal_catalog", "metric_units",
              "metric_store", "visits_v3", "hits_v3", "visits_v4", "hits_v4"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    """A hashable, rounding-tolerant form of a value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return norm(float(value), digits) if value != value.to_integral_value() else int(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        # A struct: fields in declaration order, as Spark rows are.
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(got: list[tuple], want: list[tuple], label: str = "") -> None:
    if got == want:
        return
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n"
                         f"unexpected: {extra}\nmissing: {missing}")
