"""Jobs on how figures settle, users of date ranges, and what is behind a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdelta.operators import drivers, history
from webdelta.plans.settings import settings_for
from webdelta.session import join_path, output_dir
from webdelta.sources.sinks import write_and_read
from webdelta.sources.tables import read_table


def visit_totals_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit totals as they stood at the end of every load day."""
    return history.visit_totals_as_of(read_table(spark, data_dir, "visit_log"))


def users_by_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of any range of days, from stored daily summaries."""
    daily = write_and_read(spark, history.daily_users(read_table(spark, data_dir, "hit_log")), join_path(output_dir(spark), "daily_users"))
    return history.users_by_date_range(daily)


def metric_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entry pages, counters and user types moved the visit metrics."""
    s = settings_for(spark)
    return drivers.metric_change_drivers(read_table(spark, data_dir, "visit_log"), s.base, s.cand)


def goal_change_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """95 % intervals around each goal's change in mean depth and duration."""
    s = settings_for(spark)
    return drivers.goal_change_intervals(read_table(spark, data_dir, "visit_log"), s.base, s.cand)
