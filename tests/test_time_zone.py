"""Time-based jobs give the same rows whatever the session time zone."""

from __future__ import annotations

import os

import pytest
from webdelta.plans.sql import reference_sql
from webdelta.streaming import jobs as stream_jobs
from tests.compare_util import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root

SQL = reference_sql()


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hourly_stream_in_another_time_zone(new_york, tmp_path):
    folder = os.path.join(data_root(), "odd")
    result = stream_jobs.stream_hourly_hits(new_york, folder, str(tmp_path / "home"))
    assert_same(spark_rows(result), duck_rows(duck(folder), SQL["stream_hourly_hits"]), "hourly")
