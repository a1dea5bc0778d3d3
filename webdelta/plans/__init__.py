"""Runnable jobs over an export folder.

Each ``*_job(spark, data_dir)`` reads the raw tables of ``data_dir`` with
declared schemas, runs one metric or report, writes the tables it owns under
the session's output folder (see ``webdelta.session.output_dir``) and
returns the result as a DataFrame.  Parameters (versions, threshold, site
pattern, top-n) come from ``webdelta.plans.settings``.
"""
