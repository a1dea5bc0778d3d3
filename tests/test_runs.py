"""Tables of appended runs: little is rewritten, and broken writes and merges do no harm."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from webdelta.operators.visits import latest_state
from webdelta.sources import runs

SCHEMA = "k long, at long, v string"


def newest(rows):
    return latest_state(rows, ["k"], "at")


def total(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def load_rows(spark, number):
    """Load ``number`` changes key 0 and a key of its own; made up for the test."""
    return spark.createDataFrame([(0, number, f"n{number}"), (number + 1, number, "own"), (0, -1, "old")], SCHEMA)


def content(spark, path):
    table = runs.read_runs(spark, path, load_rows(spark, 0).schema, newest)
    return sorted(tuple(r) for r in table.collect())


def expected(loads):
    return [(0, loads - 1, f"n{loads - 1}")] + [(i + 1, i, "own") for i in range(loads)]


def test_loads_are_merged_level_by_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    path = str(tmp_path / "t")
    assert content(spark, path) == []
    for number in range(9):
        runs.append_run(load_rows(spark, number), path, newest)
        assert content(spark, path) == expected(number + 1)
    live = runs._live(runs.complete_runs(spark, path))
    assert [f.split("/")[-3] for f in live] == ["level-0", "level-3"]
    assert sum(len(d) for _, d, _ in os.walk(path) if any(x.startswith("slot-") for x in d)) <= 2 * 4


def test_a_load_writes_its_own_rows_only(spark, tmp_path):
    path = str(tmp_path / "t")
    runs.append_run(spark.range(100_000).selectExpr("id k", "0L at", "cast(id as string) v"), path, newest)
    size = lambda: {p: os.path.getmtime(os.path.join(d, p)) for d, _, f in os.walk(path) for p in f}
    before = size()
    runs.append_run(load_rows(spark, 1), path, newest)
    after = size()
    assert all(after[p] == t for p, t in before.items() if p.endswith(".parquet"))
    new = [os.path.join(d, p) for d, _, f in os.walk(path) for p in f if p not in before]
    assert sum(map(os.path.getsize, new)) < 20_000


@pytest.mark.parametrize("by_number", [True, False])
def test_a_merge_that_breaks_off_is_done_again(spark, tmp_path, monkeypatch, by_number):
    monkeypatch.setattr(runs, "FAN", 2)
    path, write = str(tmp_path / "t"), runs._write_run
    add = lambda n: runs.append_run(load_rows(spark, n), path, newest, n if by_number else None)
    for number in range(3):
        add(number)

    def breaks(rows, path, level, load):
        if level:
            os.makedirs(f"{path}/level-{level}/slot-{load // 2**level % 2}/{runs.LOAD_COL}={load}", exist_ok=True)
            marks = [f"{path}/level-{level}/slot-{load // 2**level % 2}/_SUCCESS"]
            [os.remove(m) for m in marks if os.path.exists(m)]
            raise OSError("lost")
        write(rows, path, level, load)

    with monkeypatch.context() as patch:
        patch.setattr(runs, "_write_run", breaks)
        with pytest.raises(OSError):
            add(3)
    assert content(spark, path) == expected(4)
    if by_number:
        add(3)  # a stream delivers the batch again
    add(4)
    assert content(spark, path) == expected(5)


def test_sums_count_a_repeated_load_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 1), (1, 2)], "k long, n long")
    for number in (0, 1, 1, 2, 3, 3, 4):
        runs.append_run(rows if number != 2 else rows.limit(0), path, total, number)
    assert [tuple(r) for r in runs.read_runs(spark, path, rows.schema, total).collect()] == [(1, 12)]
