"""Streaming jobs over the visit, hit and report exports."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webdelta.functions.parsing import id_list_length, parse_duration, parse_id_list
from webdelta.operators.reports import validate_responses
from webdelta.operators.visits import latest_visits
from webdelta.session import join_path, output_dir
from webdelta.sources.frames import empty_frame
from webdelta.sources.runs import append_run, read_runs
from webdelta.sources.schemas import VISIT_LOG
from webdelta.sources.tables import path_exists, read_stream

BATCH_COL = "batch"
VALIDATION_COLUMNS = ["report_id", "kind", "is_valid", "has_analysis", "n_items"]


def stream_home(spark: SparkSession, name: str, source_dir: str) -> str:
    """Stable folder of one stream's checkpoints and tables, per source folder.

    The same job over the same source resumes where it stopped; another
    source gets its own progress and results.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(output_dir(spark), "streams", f"{name}-{tag}")


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition; a replay overwrites it."""
    df.write.mode("overwrite").parquet(join_path(table, f"{BATCH_COL}={batch_id}"))


def _read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batch partitions of a table (empty when nothing has been written)."""
    if not path_exists(spark, table):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def hour_start(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, without any time-zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


# ---------------------------------------------------------------- visits upsert

def stream_visit_upsert(spark: SparkSession, source_dir: str, home: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table with the latest exported state of each visit; each micro-batch writes only its own visits."""
    table = join_path(home, "visits_latest")
    run_until_caught_up(read_stream(spark, source_dir, "visit_log", max_files_per_trigger),
                        join_path(home, "checkpoint"),
                        lambda batch, batch_id: append_run(adaptive(batch), table, latest_visits, batch_id))
    return read_runs(spark, table, VISIT_LOG, latest_visits)


def stream_visit_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each visit from the visit export stream."""
    return stream_visit_upsert(spark, data_dir, stream_home(spark, "visit_upsert", data_dir))


# ---------------------------------------------------------------- running aggregates

def adaptive(batch: DataFrame) -> DataFrame:
    """Turn on adaptive execution for a micro-batch; streams turn it off, but few, sizeable files need it."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return batch


def running_sums(spark: SparkSession, stream: DataFrame, keys: list[str], sums: dict[str, Column],
                 home: str, name: str, result: Callable[[DataFrame], DataFrame] = lambda totals: totals) -> DataFrame:
    """Sums per key over everything the stream has delivered, as a plain table after every micro-batch.

    Each micro-batch adds its own sums as a run of changes, which a replay
    replaces.  Then ``result`` of the totals is written to the folder ``name``
    in ``home``, where any reader finds it.
    """
    runs, table = join_path(home, f"{name}-sums"), join_path(home, name)
    sum_batch = lambda rows: rows.groupBy(*keys).agg(*[total.alias(out) for out, total in sums.items()])
    schema = sum_batch(stream).schema
    add_up = lambda parts: parts.groupBy(*keys).agg(*[F.sum(out).alias(out) for out in sums])

    def write(batch: DataFrame, batch_id: int) -> None:
        append_run(sum_batch(adaptive(batch)), runs, add_up, batch_id)
        result(read_runs(spark, runs, schema, add_up)).write.mode("overwrite").parquet(table)

    run_until_caught_up(stream, join_path(home, f"{name}-progress"), write)
    return _read_batches(spark, table, result(empty_frame(spark, schema)).schema)


def stream_visit_totals(spark: SparkSession, source_dir: str, home: str) -> DataFrame:
    """Per-version visit totals maintained from the visit stream."""
    return running_sums(spark, read_stream(spark, source_dir, "visit_log"), ["version"], {
        "total_visits": F.count(F.lit(1)),
        "new_users": F.coalesce(F.sum("is_new_user"), F.lit(0)).cast("long"),
        "visits_depth_1": F.count_if(id_list_length("watch_ids") == 1),
        "duration_total": F.coalesce(F.sum(parse_duration("duration_sec")), F.lit(0.0))},
        home, "visit_totals", lambda totals: totals.select(
            "version", "total_visits", "new_users", "visits_depth_1",
            (F.col("total_visits") - F.col("visits_depth_1")).alias("visits_depth_2plus"), "duration_total"))


def stream_visit_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-version visit totals from the visit export stream."""
    return stream_visit_totals(spark, data_dir, stream_home(spark, "visit_totals", data_dir))


def stream_url_hit_counts(spark: SparkSession, source_dir: str, home: str) -> DataFrame:
    """Running hit and page-view counts per URL and version."""
    return running_sums(spark, read_stream(spark, source_dir, "hit_log"), ["version", "url"], {
        "hits": F.count(F.lit(1)), "page_views": F.count("page_view_id")}, home, "url_hit_counts")


def stream_url_hit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hit and page-view counts per URL from the hit export stream."""
    return stream_url_hit_counts(spark, data_dir, stream_home(spark, "url_hit_counts", data_dir))


def stream_hourly_hits(spark: SparkSession, source_dir: str, home: str) -> DataFrame:
    """Hits and distinct users per hour of hit time; late rows count in their own hour."""
    hits = (read_stream(spark, source_dir, "hit_log").where(F.col("hit_ts").isNotNull())
            .withColumn("hour_start", hour_start(F.col("hit_ts"))))
    return running_sums(spark, hits, ["version", "hour_start", "client_id"], {"hits": F.count(F.lit(1))},
                        home, "hourly_hits", lambda per_client: per_client.groupBy("version", "hour_start").agg(
                            F.sum("hits").alias("hits"), F.count("client_id").alias("users")))


def stream_hourly_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and users per hour from the hit export stream."""
    return stream_hourly_hits(spark, data_dir, stream_home(spark, "hourly_hits", data_dir))


def stream_goal_counts(spark: SparkSession, source_dir: str, home: str) -> DataFrame:
    """Running goal occurrences and distinct visit exports per goal and version."""
    reached = (read_stream(spark, source_dir, "visit_log")
               .select("version", "visit_id", "loaded_at", F.explode(parse_id_list("goal_ids")).alias("goal_id")))
    return running_sums(spark, reached, ["version", "goal_id", "visit_id", "loaded_at"], {"occurrences": F.count(F.lit(1))},
                        home, "goal_counts", lambda per_export: per_export.groupBy("version", "goal_id").agg(
                            F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("visits")))


def stream_goal_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running goal counts from the visit export stream."""
    return stream_goal_counts(spark, data_dir, stream_home(spark, "goal_counts", data_dir))


# ---------------------------------------------------------------- report validation

def stream_report_validation(spark: SparkSession, source_dir: str, home: str) -> DataFrame:
    """Validate responses as they arrive; invalid ones also go to a quarantine table.

    Report ids are unique, so a repeated delivery is recognised by its id; ids
    are all that the stream's state holds.
    """
    checked = validate_responses(read_stream(spark, source_dir, "report_log").dropDuplicates(["report_id"]))
    results, quarantine = join_path(home, "report_checks"), join_path(home, "report_quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch_partition(batch.drop("body"), results, batch_id)
            _write_batch_partition(batch.where(~F.col("is_valid")).select("report_id", "kind", "body"),
                                   quarantine, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(checked, join_path(home, "progress"), write)
    schema = T.StructType([f for f in checked.schema.fields if f.name in VALIDATION_COLUMNS])
    return _read_batches(spark, results, schema).select(*VALIDATION_COLUMNS)


def stream_report_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of saved responses from the report stream."""
    return stream_report_validation(spark, data_dir,
                                    stream_home(spark, "report_validation", data_dir))
