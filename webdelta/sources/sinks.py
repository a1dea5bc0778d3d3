"""Writers for metric tables, JSON Lines exports and report documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.sources.tables import empty_files


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, replacing the earlier table.

    With ``partition_by`` each task writes one file per partition value it
    holds; no repartition is added, so a version with most of the rows never
    lands in a single task.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table with the original column order.

    Reading the table back cuts the lineage: callers get a plan that scans the
    written files instead of recomputing the job.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_versions(df: DataFrame, path: str, versions: list[str] | None = None) -> DataFrame:
    """Replace the given site versions in a table partitioned by version, and read them back.

    Other versions stay.  ``versions`` defaults to those with rows in ``df``;
    a version that is named but has no rows ends up empty.
    """
    if versions is None:
        versions = [row[0] for row in df.select("version").distinct().collect()]
    for version in versions:  # few: each is one release of the site
        (df.where(F.col("version") == version).drop("version").write.mode("overwrite")
         .parquet(f"{path}/version={version}"))
    if not versions:
        return df.limit(0)
    return (df.sparkSession.read.schema(df.schema).option("basePath", path)
            .parquet(*[f"{path}/version={version}" for version in versions]).select(*df.columns))


def json_record(df: DataFrame) -> Column:
    """One JSON object per row, one member per column in column order; NULL is written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a string column holding JSON text as UTF-8 JSON Lines files."""
    df.select(column).write.mode("overwrite").text(path)


def write_document(df: DataFrame, column: str, path: str) -> None:
    """Write a one-row frame holding a whole JSON document as a single UTF-8 text file."""
    df.select(column).coalesce(1).write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str, item_schema: str) -> DataFrame:
    """Read ``{"analysis": [...]}`` report documents back as one row per item.

    Documents may be pretty-printed, so each file is read as one JSON value
    (``multiLine``); ``item_schema`` is the DDL of an item, for example
    ``"metric string, unit string, version_a double, version_b double,
    relative_change double"``.  ``item_no`` is the item's 1-based position.
    """
    doc = spark.read.schema(f"analysis array<struct<{item_schema}>>").option("multiLine", True).json(path)
    return doc.select(F.posexplode("analysis").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("item_no"), "item.*")


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a folder as (file_name, body, raw); ``body`` is NULL where the bytes are not UTF-8."""
    files = spark.read.format("binaryFile").load(folder)
    text = F.col("content").cast("string")
    read = files.select(F.col("_metadata.file_name").alias("file_name"), F.try_validate_utf8(text).alias("body"),
                        F.make_valid_utf8(text).alias("raw"))
    empty = [(name, "", "") for name in empty_files(spark, folder)]  # Spark's readers pass over them
    return read.union(spark.createDataFrame(empty, "file_name string, body string, raw string")) if empty else read
