"""Jobs on pages: addresses, usage measures and the tested page report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdelta.operators import pages
from webdelta.plans.report_jobs import write_report
from webdelta.plans.settings import settings_for
from webdelta.session import join_path, output_dir
from webdelta.sources.sinks import write_and_read
from webdelta.sources.tables import read_table


def url_page_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page address for every spelling of a URL, written for other jobs to join."""
    found = pages.url_page_map(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "hit_log"))
    return write_and_read(spark, found, join_path(output_dir(spark), "url_page_map"))


def build_page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage measures per page and version from raw visits and hits, written as a table."""
    found = pages.page_usage(read_table(spark, data_dir, "visit_log"), read_table(spark, data_dir, "hit_log"))
    return write_and_read(spark, found, join_path(output_dir(spark), "page_usage"), partition_by=["version"])


def page_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rates that changed beyond chance, with few false alarms over all pages; also as a JSON report."""
    s = settings_for(spark)
    tested = pages.tested_page_rates(read_table(spark, data_dir, "page_stats"), s.base, s.cand)
    written = write_and_read(spark, tested, join_path(output_dir(spark), "page_report_rows"))
    write_report(spark, written.where("significant"), "page_report")
    return written
