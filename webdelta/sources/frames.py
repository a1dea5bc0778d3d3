"""Small literal frames built on the JVM side (no Python worker needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def combine_by_key(frames: list[DataFrame], key: str) -> DataFrame:
    """Merge frames that each hold one row per ``key`` and disjoint columns into one row per key.

    A union and a single grouping replace a chain of joins: one shuffle of a
    few rows per key instead of an exchange or broadcast per join.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    others = [c for c in merged.columns if c != key]
    return merged.groupBy(key).agg(*[F.max(c).alias(c) for c in others])
