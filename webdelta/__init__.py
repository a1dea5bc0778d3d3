"""webdelta: web-analytics metrics and version comparison on Spark.

The package turns raw counter exports (one row per visit, one row per hit)
into site-wide, per-URL and per-goal metrics, compares two versions of a
site, flags and grades the large changes and writes the results as Parquet
tables and JSON reports.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:

* ``webdelta.sources``   declared schemas, readers and writers
* ``webdelta.functions`` Column -> Column helpers (parsing, change formulas)
* ``webdelta.operators`` DataFrame -> DataFrame building blocks
* ``webdelta.plans``     runnable jobs over an export folder, and the CLI
* ``webdelta.streaming`` Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
