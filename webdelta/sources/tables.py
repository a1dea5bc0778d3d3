"""Readers for export folders and for metric tables written by the jobs.

An export folder holds one Parquet file (or folder of files) per table,
named ``<table>.parquet``.  Readers always apply the declared schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webdelta.session import join_path
from webdelta.sources.frames import empty_frame
from webdelta.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of an export folder with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


MAX_FILES_PER_TRIGGER_CONF = "spark.webdelta.streamMaxFilesPerTrigger"
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def read_versioned(spark: SparkSession, paths_by_version: dict[str, str], name: str) -> DataFrame:
    """Read exports kept as one file (or folder) per site version and tag each row.

    Each path is read with the table's declared schema minus ``version``;
    the version label becomes a literal column and the parts are appended.
    Spark plans the union as one scan per part with no shuffle.
    """
    schema = T.StructType([f for f in RAW_TABLES[name].fields if f.name != "version"])
    parts = [spark.read.schema(schema).parquet(path).withColumn("version", F.lit(version))
             for version, path in paths_by_version.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*RAW_TABLES[name].names)


def select_versions(df: DataFrame, labels: list[str]) -> DataFrame:
    """Rows of the given versions only."""
    return df.where(F.col("version").isin(*labels))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of export files.

    ``<table>.parquet`` and numbered parts such as ``<table>-0001.parquet`` are
    read, each a single file or a folder of files; other names that begin
    alike are not.  New files are picked up in order of arrival.  The schema is declared, never inferred.
    Each micro-batch takes at most ``max_files_per_trigger`` files (default
    from ``spark.webdelta.streamMaxFilesPerTrigger``, else 1000), so a large
    backlog is worked off in bounded batches.
    """
    limit = max_files_per_trigger or int(
        spark.conf.get(MAX_FILES_PER_TRIGGER_CONF, str(DEFAULT_MAX_FILES_PER_TRIGGER)))
    return (spark.readStream.schema(RAW_TABLES[name])
            .option("maxFilesPerTrigger", str(limit))
            .parquet(join_path(data_dir, name + "{,-[0-9]*}.parquet")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files in ``folder`` that have no bytes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in files if f.isFile() and not f.getLen()]
    return [name for name in names if not name.startswith(("_", "."))]


def read_metric_table(spark: SparkSession, path: str,
                      empty_schema: T.StructType | None = None) -> DataFrame:
    """Read a metric table written earlier; a missing table is an error.

    A table written from an empty result with partition columns has no data
    files to take a schema from; ``empty_schema`` then gives its columns.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"metric table not found: {path}")
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if empty_schema is None or err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_frame(spark, empty_schema)


def require_columns(df: DataFrame, required: list[str], table: str = "table") -> DataFrame:
    """Fail with the list of missing columns when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} is missing required columns: {', '.join(missing)}")
    return df
