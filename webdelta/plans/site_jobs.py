"""Site-wide metric jobs: visit and hit totals, users, top pages, the full metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdelta.operators import site, visits as vis
from webdelta.plans.settings import settings_for
from webdelta.session import join_path, output_dir
from webdelta.sources.sinks import write_and_read
from webdelta.sources.tables import read_table


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_log")


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_log")


def visit_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit row with its depth and bounce flag."""
    return vis.visit_depth(_visits(spark, data_dir))


def visit_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, new users, bounces and mean duration per version."""
    return site.visit_totals(_visits(spark, data_dir))


def hit_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rows per version."""
    return site.hit_totals(_hits(spark, data_dir))


def unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct clients per version (NULL counts once)."""
    return site.unique_users(_hits(spark, data_dir))


def page_views_per_url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per URL and version, no site filter."""
    return site.page_views_per_url(_hits(spark, data_dir))


def top_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed URLs of each version, ranked."""
    return site.top_pages(_hits(spark, data_dir), settings_for(spark).top_pages)


def top_pages_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of the three most viewed URLs per version."""
    return site.top_pages_count(_hits(spark, data_dir), settings_for(spark).top_pages_count_k)


def top_landing_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent entry page per version."""
    return site.top_landing_page(_visits(spark, data_dir))


def top_exit_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent exit page per version."""
    return site.top_exit_page(_visits(spark, data_dir))


def write_full_metrics(spark: SparkSession, data_dir: str, with_goals: bool,
                       out_dir: str | None = None) -> DataFrame:
    """Compute the wide site metrics and write them as ``full_metrics``, replacing it."""
    s = settings_for(spark)
    wide = site.site_metrics(_visits(spark, data_dir), _hits(spark, data_dir), with_goals,
                             s.top_pages_count_k)
    return write_and_read(spark, wide, join_path(out_dir or output_dir(spark), "full_metrics"))


def build_full_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full metrics table: site metrics of each version, written as Parquet."""
    return write_full_metrics(spark, data_dir, with_goals=False)


def build_full_metrics_with_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full metrics table with goal totals, written as Parquet."""
    return write_full_metrics(spark, data_dir, with_goals=True)


def write_key_metrics(spark: SparkSession, wide: DataFrame, out_dir: str | None = None) -> DataFrame:
    s = settings_for(spark)
    table = site.key_metrics(wide, s.base, s.cand)
    return write_and_read(spark, table, join_path(out_dir or output_dir(spark), "advanced_metrics"))


def build_key_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten key metrics as rows with one column per compared version, written as ``advanced_metrics``."""
    wide = site.site_metrics(_visits(spark, data_dir), _hits(spark, data_dir))
    return write_key_metrics(spark, wide)
