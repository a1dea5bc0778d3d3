"""Goal jobs: converting visits, occurrences, totals, coverage, stats tables and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdelta.operators import goals, site, visits as vis
from webdelta.plans.settings import settings_for
from webdelta.session import join_path, output_dir
from webdelta.sources.sinks import write_and_read
from webdelta.sources.tables import read_table


def converting_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose goal list has at least one element."""
    return vis.converting_visits(read_table(spark, data_dir, "visit_log"))


def goal_occurrences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per goal list element of each visit."""
    return vis.goal_occurrences(read_table(spark, data_dir, "visit_log"))


def goal_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal occurrences and mean depth and duration of their visits, per version."""
    return site.goal_totals(read_table(spark, data_dir, "visit_log"))


def goal_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many and which goals each version reached."""
    return goals.goal_coverage(read_table(spark, data_dir, "visit_log"))


def common_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals reached in both compared versions."""
    s = settings_for(spark)
    return goals.common_goals(read_table(spark, data_dir, "visit_log"), s.base, s.cand)


def label_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary name and description of every goal reached in both versions."""
    s = settings_for(spark)
    common = goals.common_goals(read_table(spark, data_dir, "visit_log"), s.base, s.cand)
    return goals.label_goals(common, read_table(spark, data_dir, "goal_catalog"))


def write_goal_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-goal stats written as ``goal_stats`` partitioned by version, replacing it."""
    stats = goals.goal_stats(read_table(spark, data_dir, "visit_log"))
    return write_and_read(spark, stats, join_path(out_dir or output_dir(spark), "goal_stats"),
                          partition_by=["version"])


def build_goal_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goal stats table: mean depth and duration per goal and version."""
    return write_goal_stats(spark, data_dir)


def write_common_goal_stats(spark: SparkSession, stats: DataFrame,
                            out_dir: str | None = None) -> DataFrame:
    s = settings_for(spark)
    common = goals.common_goal_stats(stats, s.base, s.cand)
    name = f"goal_stats_common_{s.base}_{s.cand}"
    return write_and_read(spark, common, join_path(out_dir or output_dir(spark), name))


def build_common_goal_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal stats of goals reached in both versions, stacked into one table."""
    stats = goals.goal_stats(read_table(spark, data_dir, "visit_log"))
    return write_common_goal_stats(spark, stats)


def goal_conversion_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each version's visits reaching each goal."""
    return goals.goal_conversion_rates(read_table(spark, data_dir, "visit_log"))


def goal_conversion_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each common goal's conversion rate between versions, with a z-test."""
    s = settings_for(spark)
    rates = goals.goal_conversion_rates(read_table(spark, data_dir, "visit_log"))
    return goals.goal_conversion_changes(rates, s.base, s.cand)
