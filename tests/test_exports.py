"""Exports kept one file per version: renamed columns, missing columns, repeated imports."""

from __future__ import annotations

import pytest

from webdelta.sources.exports import HIT_NAMES, read_export


def test_export_is_renamed_and_filled(spark, tmp_path):
    path = str(tmp_path / "hits_v9.parquet")
    spark.sql("select 7L watchID, 8L pageViewID, '/a' URL, timestamp_ntz'2026-01-01 00:00:00' dateTime, "
              "9L clientID, 'x' extra").write.parquet(path)
    row = read_export(spark, path, "hit_log", "v9", HIT_NAMES).first()
    assert (row.watch_id, row.version, row.page_view_id, row.url, row.client_id, row.loaded_at) == (7, "v9", 8, "/a", 9, None)


def test_missing_mapped_column_is_named(spark, tmp_path):
    path = str(tmp_path / "hits_v9.parquet")
    spark.sql("select 7L watchID, '/a' URL").write.parquet(path)
    with pytest.raises(ValueError, match="pageViewID, dateTime, clientID"):
        read_export(spark, path, "hit_log", "v9", HIT_NAMES)


def test_importing_again_replaces_only_that_version(spark, sf001):
    from webdelta.plans.ingest_jobs import import_version_exports_job
    both = import_version_exports_job(spark, sf001).groupBy("version").count().collect()
    spark.conf.set("spark.webdelta.importVersions", "v4")
    try:
        import_version_exports_job(spark, sf001)
    finally:
        spark.conf.unset("spark.webdelta.importVersions")
    from webdelta.session import join_path, output_dir
    table = spark.read.parquet(join_path(output_dir(spark), "visits")).where("version in ('v3', 'v4')")
    assert sorted(table.groupBy("version").count().collect()) == sorted(both)
