"""Keyed tables that grow by appended runs of changes.

Each load writes only its own rows, as a new run.  Eight runs of one level are
merged into one run of the next, so after n loads a row has been rewritten
about log8(n) times and at most eight runs per level exist.  Reading puts the
live runs together; ``combine`` then gives one row per key.  It must give the
same result however the rows are grouped, as the latest row or a sum does.

A run's place follows from the number of its load alone, and a run counts only
once Spark has marked it complete.  Writing a load again replaces it, and a merge
that broke off is done again before the next load, from runs that are still there.
A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webdelta.session import join_path
from webdelta.sources.frames import empty_frame

FAN = 8
LOAD_COL = "run_load"
Combine = Callable[[DataFrame], DataFrame]


def complete_runs(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """Folder of every complete run by (level, last load in it)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(join_path(path, "level-*", "slot-*", "*"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(str(s.getPath().getParent()), s.getPath().getName()) for s in files.globStatus(pattern) or []]
    done = {slot for slot, name in found if name == "_SUCCESS"}
    return {(int(slot.rsplit("level-", 1)[1].split("/")[0]), int(name.split("=")[1])): f"{slot}/{name}"
            for slot, name in found if slot in done and name.startswith(LOAD_COL + "=")}


def _live(runs: dict[tuple[int, int], str]) -> list[str]:
    """The fewest runs that hold every load once; loads without rows have none."""
    live, load = [], max((last for _, last in runs), default=-1)
    while load >= 0:
        level = max((level for level, last in runs if last == load), default=None)
        if level is not None:
            live.append(runs[level, load])
        load -= FAN ** (level or 0)
    return live


def _write_run(rows: DataFrame, path: str, level: int, load: int) -> None:
    slot = load // FAN**level % FAN
    (rows.hint("rebalance").withColumn(LOAD_COL, F.lit(load)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(LOAD_COL)
     .parquet(join_path(path, f"level-{level}", f"slot-{slot}")))


def _merge_due(spark: SparkSession, path: str, schema: T.StructType, combine: Combine, load: int) -> None:
    """Merge the levels that ``load`` has filled, unless that is done."""
    level = 1
    while load >= 0 and (load + 1) % FAN**level == 0:
        runs, size = complete_runs(spark, path), FAN ** (level - 1)
        if (level, load) not in runs:
            parts = [runs[level - 1, last] for last in range(load, load - FAN * size, -size) if (level - 1, last) in runs]
            if parts:
                _write_run(combine(spark.read.schema(schema).parquet(*parts)), path, level, load)
        level += 1


def append_run(rows: DataFrame, path: str, combine: Combine, load: int | None = None) -> None:
    """Add ``rows`` to the table at ``path``.

    ``load`` numbers the loads from 0, for sources that may deliver one again;
    without it the load comes after the last.
    """
    spark = SparkSession.getActiveSession() or rows.sparkSession
    if load is None:
        load = max((last for _, last in complete_runs(spark, path)), default=-1) + 1
    changes = combine(rows)
    _merge_due(spark, path, changes.schema, combine, load - 1)
    _write_run(changes, path, 0, load)
    _merge_due(spark, path, changes.schema, combine, load)


def read_runs(spark: SparkSession, path: str, schema: T.StructType, combine: Combine) -> DataFrame:
    """The table's rows, one per key."""
    live = _live(complete_runs(spark, path))
    return combine(spark.read.schema(schema).parquet(*live)) if live else empty_frame(spark, schema)
