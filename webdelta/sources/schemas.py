"""Declared schemas of the raw exports and reference tables.

Reading with a declared schema (never an inferred one) keeps column types
stable across export files and lets Spark skip schema inference on large
folders.  Unsigned 8-bit columns are read as ``smallint``; timestamps carry no
time zone (``timestamp_ntz``).
"""

from pyspark.sql import types as T

VISIT_LOG = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("counter_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("watch_ids", T.StringType()),
    T.StructField("is_new_user", T.ShortType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("start_ts_utc", T.TimestampNTZType()),
    T.StructField("duration_sec", T.StringType()),
    T.StructField("start_url", T.StringType()),
    T.StructField("end_url", T.StringType()),
    T.StructField("goal_ids", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

HIT_LOG = T.StructType([
    T.StructField("watch_id", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("page_view_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("hit_ts", T.TimestampNTZType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Per-page measures, in export order: the 22 columns after ``page``.
PAGE_MEASURES = [
    ("sessions", T.LongType()), ("clicks", T.LongType()),
    ("time_on_page_avg", T.DoubleType()), ("bounce_rate", T.DoubleType()),
    ("exit_rate", T.DoubleType()), ("scroll_25", T.DoubleType()),
    ("scroll_50", T.DoubleType()), ("scroll_75", T.DoubleType()),
    ("scroll_100", T.DoubleType()), ("pages_per_session", T.DoubleType()),
    ("search_usage_pct", T.DoubleType()), ("conversions", T.LongType()),
    ("back_button_clicks", T.LongType()), ("time_to_first_click", T.DoubleType()),
    ("form_started", T.LongType()), ("form_abandoned", T.LongType()),
    ("field_errors", T.LongType()), ("time_to_complete_form", T.DoubleType()),
    ("field_focuses", T.LongType()), ("funnel_step_1", T.LongType()),
    ("funnel_step_2", T.LongType()), ("funnel_step_3", T.LongType()),
]

PAGE_STATS = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("version", T.StringType()),
     T.StructField("page", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in PAGE_MEASURES]
)

REPORT_LOG = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

GOAL_CATALOG = T.StructType([
    T.StructField("goal_id", T.LongType()),
    T.StructField("goal_name", T.StringType()),
    T.StructField("goal_description", T.StringType()),
])

METRIC_UNITS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("unit", T.StringType()),
])

RAW_TABLES = {
    "visit_log": VISIT_LOG,
    "hit_log": HIT_LOG,
    "page_stats": PAGE_STATS,
    "report_log": REPORT_LOG,
    "goal_catalog": GOAL_CATALOG,
    "metric_units": METRIC_UNITS,
}
