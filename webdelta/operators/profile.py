"""Table description and row export for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdelta.sources.sinks import json_record


def profile_table(df: DataFrame, required: list[str]) -> DataFrame:
    """Size, column names and types, versions found and missing required columns, as one row.

    Names, types and missing columns come from the schema; only the row count
    and the distinct versions need a pass over the data.  A missing column is
    reported, never raised.
    """
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    missing = [c for c in required if c not in names]
    if "version" in names:
        versions = F.sort_array(F.collect_set("version"))
    else:
        versions = F.array().cast("array<string>")
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), versions.alias("versions_found"))
    return agg.select(
        "total_rows", F.lit(len(names)).alias("total_columns"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("columns"),
        F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("data_types"),
        "versions_found",
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing"))


def export_records(df: DataFrame) -> DataFrame:
    """Every row as one JSON object (column order kept, NULL written as null, non-ASCII kept)."""
    return df.select(json_record(df).alias("record"))
