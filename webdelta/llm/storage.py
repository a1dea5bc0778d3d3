"""Intermediate tables written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from webdelta.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    The written files end the lineage: later steps, and retries after a lost
    executor, read them instead of computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
