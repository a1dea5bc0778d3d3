"""Exports kept one file per site version, under the exporter's own column names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webdelta.sources.schemas import RAW_TABLES
from webdelta.sources.tables import path_exists, read_table, require_columns, table_path

# Export name -> common name.
VISIT_NAMES = {
    "visitID": "visit_id", "counterID": "counter_id", "watchIDs": "watch_ids", "isNewUser": "is_new_user",
    "date": "visit_date", "dateTime": "start_ts", "dateTimeUTC": "start_ts_utc",
    "visitDuration": "duration_sec", "startURL": "start_url", "endURL": "end_url", "goalsID": "goal_ids",
}
HIT_NAMES = {"watchID": "watch_id", "pageViewID": "page_view_id", "URL": "url", "dateTime": "hit_ts",
             "clientID": "client_id"}
# Common table -> (prefix of its per-version exports, their column names).
EXPORTS = {"visit_log": ("visits", VISIT_NAMES), "hit_log": ("hits", HIT_NAMES)}


def read_export(spark: SparkSession, path: str, table: str, version: str, names: dict[str, str]) -> DataFrame:
    """One version's export in the form of the common ``table``.

    A mapped column that the export lacks is an error that names it.  Columns
    outside the mapping are ignored; common columns it does not fill are NULL.
    """
    require_columns(spark.read.parquet(path), list(names), path)
    declared = RAW_TABLES[table]
    schema = T.StructType([T.StructField(own, declared[common].dataType) for own, common in names.items()])
    renamed = spark.read.schema(schema).parquet(path).withColumnsRenamed(names).withColumn("version", F.lit(version))
    return renamed.select(*[
        F.col(f.name) if f.name in renamed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in declared])


def export_path(data_dir: str, table: str, version: str) -> str:
    return table_path(data_dir, f"{EXPORTS[table][0]}_{version}")


def read_exports(spark: SparkSession, data_dir: str, table: str, versions: list[str]) -> DataFrame:
    """The per-version exports of ``table`` for all ``versions``, one below the other."""
    return reduce(DataFrame.unionByName, [
        read_export(spark, export_path(data_dir, table, v), table, v, EXPORTS[table][1]) for v in versions])


def read_all_versions(spark: SparkSession, data_dir: str, table: str, versions: list[str]) -> DataFrame:
    """Rows of ``versions``: from a version's own export where there is one, else from the common table."""
    own = [v for v in versions if path_exists(spark, export_path(data_dir, table, v))]
    common = [v for v in versions if v not in own]
    parts = [read_table(spark, data_dir, table).where(F.col("version").isin(common))] if common else []
    return reduce(DataFrame.unionByName, parts + ([read_exports(spark, data_dir, table, own)] if own else []))
