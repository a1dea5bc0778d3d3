"""Jobs on visitors' paths and on the hits and users behind the visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdelta.operators import journeys, paths
from webdelta.sources.tables import read_table


def counter_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and hits per counter and version, to spot counters missing from an export."""
    return journeys.counter_consistency(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "hit_log"))


def goal_funnel_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry pages behind each goal's converting visits."""
    return journeys.goal_funnel_steps(read_table(spark, data_dir, "visit_log"))


def page_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from page to page in each version."""
    return journeys.page_transitions(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "hit_log"))


def recover_missing_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits rebuilt from hits that no exported visit lists."""
    return journeys.recover_missing_visits(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "hit_log"))


def user_return_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first-visit day come back, by days since."""
    return journeys.user_return_cohorts(read_table(spark, data_dir, "visit_log"))


def page_goal_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a visit on each page still ends in a goal, to find pages where a version loses visitors."""
    return paths.page_goal_probability(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "hit_log"))
