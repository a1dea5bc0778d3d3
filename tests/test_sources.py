"""How tables are found, merged and described, and what counts as whole JSON text."""

from __future__ import annotations

import os
import shutil

import pytest

from webdelta.functions.parsing import id_list_length, parse_id_list
from webdelta.operators.reports import report_items, validate_responses
from webdelta.plans.compare_jobs import compare_stored_metrics_job
from webdelta.plans.ingest_jobs import profile_metric_table_job
from webdelta.sources.tables import read_table
from webdelta.streaming import jobs as streams

from tests.compare_util import assert_same, spark_rows


def test_stream_reads_folders_and_numbered_parts_only(spark, odd, tmp_path):
    hits = read_table(spark, odd, "hit_log")
    hits.repartition(3).write.parquet(str(tmp_path / "hit_log.parquet"))
    for name in ("hit_log_backup.parquet", "hit_log-0001.parquet"):
        shutil.copy(os.path.join(odd, "hit_log.parquet"), tmp_path / name)
    counts = streams.stream_url_hit_counts(spark, str(tmp_path), str(tmp_path / "home"))
    total = [c for c in counts.columns if c not in ("version", "url")][0]
    assert counts.agg({total: "sum"}).first()[0] == 2 * hits.count()


def test_profile_describes_the_stored_columns(spark, odd, tmp_path):
    changed = read_table(spark, odd, "page_stats").drop("sessions").selectExpr("*", "1 as dwell_time")
    changed.write.parquet(str(tmp_path / "page_stats.parquet"))
    row = profile_metric_table_job(spark, str(tmp_path)).first()
    assert row["missing"] == ["sessions"] and row["columns"][-1] == "dwell_time"


def test_missing_stored_metrics_are_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        compare_stored_metrics_job(spark, str(tmp_path))


@pytest.mark.parametrize("text,ids", [
    ("[1,2]", [1, 2]), (" [1 , \"2\"] ", [1, 2]), ("[]", []), ("[1.5,[2],3]", [None, None, 3]),
    ("[1,2]x", None), ("[1,2] [3]", None), ("[1]]x", None), ("[1],0]x", None), ('["1\n"]', None), ("[1", None), (None, None),
])
def test_id_lists_are_whole_texts(spark, text, ids):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_id_list("t").alias("ids"), id_list_length("t").alias("n")).first()
    assert row["ids"] == ids and row["n"] == (None if ids is None else len(ids))


def test_reports_are_checked_strictly_and_keep_repeated_names(spark):
    # Report bodies made up for the test, most of them deliberately broken.
    bodies = ['{"analysis": [{"metric": "a", "metric": "b"}]}', "{'analysis': []}", '{"analysis": ["\n"]}',
              '1,0]x[', '{"analysis": []} {}', ' {"analysis": [{}, 1]} ', "3"]
    reports = spark.createDataFrame([(i, "metrics", b) for i, b in enumerate(bodies)], "report_id long, kind string, body string")
    checked = validate_responses(reports)
    assert [(r["is_valid"], r["n_items"]) for r in checked.orderBy("report_id").collect()] == [
        (True, 1), (False, None), (False, None), (False, None), (False, None), (True, 2), (True, 0)]
    items = report_items(checked).orderBy("report_id").collect()
    assert [(r["report_id"], r["item_no"], r["metric"]) for r in items] == [(0, 1, "b"), (5, 1, None)]
