"""Session helpers: building a session and locating shared output folders.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; written intermediate tables and job outputs default to sub-folders of
it.  ``spark.webdelta.outputDir`` overrides the output location.  Only when
neither is set (a laptop run or a test) is a fresh local folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.webdelta.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "webdelta", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Defaults apply only where ``spark-submit`` or the environment set nothing:
    adaptive execution re-plans joins, coalesces small shuffle partitions
    toward 128 MB and splits skewed ones.  Size ``spark.sql.shuffle.partitions``
    for the largest shuffle at the target scale.
    """
    from pyspark import SparkConf

    given = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  Only a local-mode session (laptop runs, tests) with nothing
    set gets a new local folder; on a cluster the setting is required,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "written tables and merge staging live there")
        configured = tempfile.mkdtemp(prefix="webdelta-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.webdelta.outputDir`` when set, else ``<spark.checkpoint.dir>/webdelta-tables``.
    The configured path is used as given (Spark adds a per-application
    sub-folder only to RDD checkpoints), so tables and stream progress
    survive an application restart.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/webdelta-tables"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint dir for one run's staging data."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
