"""Ingest jobs: clean visits and hits, latest visit state, hit de-duplication, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.operators import profile, visits as vis
from webdelta.session import join_path, output_dir
from webdelta.plans.settings import settings_for
from webdelta.sources.exports import read_exports
from webdelta.sources.runs import append_run, read_runs
from webdelta.sources.schemas import VISIT_LOG
from webdelta.sources.sinks import replace_versions, write_and_read, write_json_lines, write_table
from webdelta.sources.tables import read_table, table_path

# Columns a page-level dashboard needs: page and version keys, sessions and
# dwell time.  Dwell time is not exported yet, so profiles report it missing.
PAGE_PROFILE_REQUIRED = ["page_id", "version", "sessions", "dwell_time"]


def ingest_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean visits per version; rows whose id lists do not parse also go to quarantine, as exported."""
    out = output_dir(spark)
    raw = read_table(spark, data_dir, "visit_log")
    clean = vis.clean_visits(raw)
    written = replace_versions(clean, join_path(out, "visits"))
    write_table(raw.where(vis.has_unparsed_list()), join_path(out, "visits_quarantine"))
    return written


def ingest_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with a page-view flag, written per version."""
    clean = vis.clean_hits(read_table(spark, data_dir, "hit_log"))
    return replace_versions(clean, join_path(output_dir(spark), "hits"))


def import_version_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exports kept one file per version to the common visits and hits tables.

    Exactly the imported versions are replaced, also by exports without rows.
    """
    versions = list(settings_for(spark).import_versions)
    visits = vis.clean_visits(read_exports(spark, data_dir, "visit_log", versions))
    hits = vis.clean_hits(read_exports(spark, data_dir, "hit_log", versions))
    replace_versions(hits, join_path(output_dir(spark), "hits"), versions)
    written = replace_versions(visits, join_path(output_dir(spark), "visits"), versions)
    return written.drop("client_id", "loaded_at")  # not exported per version


def upsert_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the visit export into the latest-state visits table and return the table."""
    path = join_path(output_dir(spark), "visits_latest")
    append_run(read_table(spark, data_dir, "visit_log"), path, vis.latest_visits)
    return read_runs(spark, path, VISIT_LOG, vis.latest_visits)


def dedupe_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit once, written as a table partitioned by version."""
    hits = read_table(spark, data_dir, "hit_log")
    return write_and_read(spark, vis.dedupe_hits(hits), join_path(output_dir(spark), "hits_unique"),
                          partition_by=["version"])


def export_table_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The goal dictionary as JSON Lines records, one per row."""
    path = join_path(output_dir(spark), "goal_catalog_records")
    records = profile.export_records(read_table(spark, data_dir, "goal_catalog"))
    write_json_lines(records, "record", path)
    return spark.read.text(path).select(F.col("value").alias("record"))


def profile_metric_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, columns, types and versions of the page statistics, and missing required columns."""
    stored = spark.read.parquet(table_path(data_dir, "page_stats"))  # the file's own columns, not the declared ones
    return profile.profile_table(stored, PAGE_PROFILE_REQUIRED)
