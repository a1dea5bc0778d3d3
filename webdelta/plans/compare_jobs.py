"""Comparison jobs: site, goal and page comparisons, counts, payloads and rate tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webdelta.functions.change import abs_change_pct, ratio, severity
from webdelta.operators import compare, goals, site, reports
from webdelta.plans.goal_jobs import write_goal_stats
from webdelta.plans.settings import settings_for
from webdelta.plans.site_jobs import write_full_metrics
from webdelta.session import join_path, output_dir
from webdelta.sources.schemas import PAGE_MEASURES
from webdelta.sources.sinks import write_and_read
from webdelta.sources.tables import read_metric_table, read_table, require_columns, table_path

GOAL_STAT_REQUIRED = ["goal_id", "avg_steps", "avg_duration_sec", "version"]
GOAL_STATS_SCHEMA = T.StructType([
    T.StructField("goal_id", T.LongType()), T.StructField("avg_steps", T.DoubleType()),
    T.StructField("avg_duration_sec", T.DoubleType()), T.StructField("version", T.StringType())])
VISIT_CHANGE_METRICS = ["total_visits", "new_users", "visits_depth_1", "visits_depth_2plus",
                        "session_duration_sec", "new_user_rate", "bounce_rate",
                        "user_engagement", "deep_visits_rate"]


def site_comparison(spark: SparkSession, data_dir: str, with_goals: bool = False) -> DataFrame:
    """Write the full metrics table, read it back and compare its numeric metrics."""
    s = settings_for(spark)
    write_full_metrics(spark, data_dir, with_goals)
    wide = read_metric_table(spark, join_path(output_dir(spark), "full_metrics"))
    return compare.compare_site_metrics(wide, s.base, s.cand, s.threshold)


def goal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the goal stats table, read it back, check its columns and compare common goals."""
    s = settings_for(spark)
    write_goal_stats(spark, data_dir)
    stats = read_metric_table(spark, join_path(output_dir(spark), "goal_stats"), GOAL_STATS_SCHEMA)
    require_columns(stats, GOAL_STAT_REQUIRED, "goal_stats")
    return compare.compare_goal_stats(stats, s.base, s.cand, s.threshold)


def compare_site_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric site metric compared between baseline and candidate."""
    return site_comparison(spark, data_dir)


def significant_site_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site metrics whose change exceeds the threshold."""
    return compare.significant_only(site_comparison(spark, data_dir))


def compare_goal_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth and duration of each common goal compared between versions."""
    return goal_comparison(spark, data_dir)


def significant_goal_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goal with a significant change, only its significant metrics."""
    return compare.significant_goal_metrics(goal_comparison(spark, data_dir))


def change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compared and significantly changed site metrics and goals."""
    return compare.change_counts(site_comparison(spark, data_dir), goal_comparison(spark, data_dir))


def full_metrics_analysis_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site comparison packed as one JSON document for a report writer."""
    cmp = site_comparison(spark, data_dir)
    wide = read_metric_table(spark, join_path(output_dir(spark), "full_metrics"))
    return reports.full_metrics_payload(cmp, wide)


def goals_analysis_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goal comparison and coverage packed as one JSON document."""
    s = settings_for(spark)
    cmp = goal_comparison(spark, data_dir)
    coverage = goals.goal_coverage(read_table(spark, data_dir, "visit_log"))
    return reports.goals_payload(cmp, coverage, s.base, s.cand)


def compare_page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's measures compared between versions, written as a table."""
    s = settings_for(spark)
    pages = read_table(spark, data_dir, "page_stats")
    cmp = compare.compare_page_stats(pages, [m for m, _ in PAGE_MEASURES], s.base, s.cand,
                                     s.threshold)
    cmp = cmp.select("page_id", "page", "metric", "v1_value", "v2_value", "change_percent",
                     "is_significant")
    return write_and_read(spark, cmp, join_path(output_dir(spark), "page_comparison"))


def visit_metric_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How bounce rate and the other visit metrics changed, and how severe each change is."""
    s = settings_for(spark)
    totals = site.visit_totals(read_table(spark, data_dir, "visit_log"))
    tv = F.col("total_visits")
    wide = totals.select(
        "version", *VISIT_CHANGE_METRICS[:5],
        ratio(F.col("new_users"), tv, 100.0).alias("new_user_rate"),
        ratio(F.col("visits_depth_1"), tv, 100.0).alias("bounce_rate"),
        ratio(F.col("visits_depth_2plus"), tv, 100.0).alias("user_engagement"),
        ratio(F.col("visits_depth_2plus"), tv, 100.0).alias("deep_visits_rate"))
    cmp = compare.compare_versions(wide, [], VISIT_CHANGE_METRICS, s.base, s.cand, s.threshold)
    size = abs_change_pct(F.col("v1_value"), F.col("v2_value"))
    return cmp.select("metric", "v1_value", "v2_value", "change_percent", "is_significant",
                      size.alias("abs_change"), severity(size).alias("severity"))


def rate_change_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-tests of the visit rates between versions."""
    s = settings_for(spark)
    totals = site.visit_totals(read_table(spark, data_dir, "visit_log"))
    rates = {"new_user_rate": "new_users", "bounce_rate": "visits_depth_1",
             "deep_visits_rate": "visits_depth_2plus"}
    return compare.rate_tests(totals, rates, s.base, s.cand)


STORED_METRICS_CONF = "spark.webdelta.storedMetrics"


def compare_stored_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between versions in a table of metrics that earlier runs stored.

    ``spark.webdelta.storedMetrics`` names the table (default ``metric_store``).
    No raw export is read, and a missing table is an error.
    """
    s = settings_for(spark)
    stored = read_metric_table(spark, table_path(data_dir, spark.conf.get(STORED_METRICS_CONF, "metric_store")))
    return compare.compare_stored_metrics(stored, s.base, s.cand, s.threshold)
