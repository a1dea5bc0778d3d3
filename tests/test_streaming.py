"""Streams over export files survive stops and restarts and end equal to the batch answers."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from webdelta.plans.sql import reference_sql
from webdelta.operators.visits import latest_visits
from webdelta.sources.runs import append_run, read_runs
from webdelta.sources.tables import read_table
from webdelta.streaming import jobs
from tests.compare_util import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root

SQL = reference_sql()


def split_table(src_dir: str, name: str, out_dir: str, parts: int, seed: int) -> list[str]:
    """Shuffle a table's rows and write them as ``parts`` export files; return their paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def run_in_stages(spark, tmp_path, name, runner, parts=3):
    """Deliver the parts in two stages with a restart between, then run once more."""
    odd = os.path.join(data_root(), "odd")
    staged = tmp_path / "staged"
    source = tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    paths = split_table(odd, name, str(staged), parts, seed=7)
    home = str(tmp_path / "home")
    shutil.copy(paths[0], source)
    runner(spark, str(source), home)
    for p in paths[1:]:
        shutil.copy(p, source)
    runner(spark, str(source), home)
    return runner(spark, str(source), home), odd


def test_stream_report_validation_restart(spark, tmp_path):
    from webdelta.operators.reports import validate_responses
    result, odd = run_in_stages(spark, tmp_path, "report_log", jobs.stream_report_validation)
    batch = validate_responses(read_table(spark, odd, "report_log")).drop("body")
    assert_same(spark_rows(result), spark_rows(batch), "stream_report_validation")


def test_stream_visit_upsert_one_file_per_batch(spark, tmp_path):
    odd = os.path.join(data_root(), "odd")
    source = tmp_path / "source"
    source.mkdir()
    split_table(odd, "visit_log", str(source), 4, seed=11)
    result = jobs.stream_visit_upsert(spark, str(source), str(tmp_path / "home"),
                                      max_files_per_trigger=1)
    assert_same(spark_rows(result), duck_rows(duck(odd), SQL["stream_visit_upsert"]), "upsert")


@pytest.mark.parametrize("name,table,runner", [
    ("stream_hourly_hits", "hit_log", jobs.stream_hourly_hits),
    ("stream_goal_counts", "visit_log", jobs.stream_goal_counts),
])
def test_distinct_counts_across_micro_batches(spark, tmp_path, name, table, runner):
    odd = os.path.join(data_root(), "odd")
    source = tmp_path / "source"
    source.mkdir()
    split_table(odd, table, str(source), 4, seed=3)
    spark.conf.set("spark.webdelta.streamMaxFilesPerTrigger", "1")
    try:
        result = runner(spark, str(source), str(tmp_path / "home"))
    finally:
        spark.conf.unset("spark.webdelta.streamMaxFilesPerTrigger")
    assert_same(spark_rows(result), duck_rows(duck(odd), SQL[name]), name)


def test_report_stream_ignores_redelivered_files(spark, tmp_path):
    from webdelta.operators.reports import validate_responses
    odd = os.path.join(data_root(), "odd")
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    paths = split_table(odd, "report_log", str(staged), 2, seed=5)
    home = str(tmp_path / "home")
    for p in paths:
        shutil.copy(p, source)
    jobs.stream_report_validation(spark, str(source), home)
    shutil.copy(paths[0], source / "report_log-9999.parquet")
    result = jobs.stream_report_validation(spark, str(source), home)
    batch = validate_responses(read_table(spark, odd, "report_log")).drop("body")
    assert_same(spark_rows(result), spark_rows(batch), "redelivered")
