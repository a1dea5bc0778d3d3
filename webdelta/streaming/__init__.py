"""Structured Streaming versions of the visit, hit and report jobs.

Every stream reads export files with a declared schema, records its progress
in a checkpoint folder and writes through an idempotent sink, so a stop and
restart neither loses nor repeats input:

* keyed results are merged into a table (latest value per key wins);
* additive results are written per micro-batch into a ``batch=<id>``
  partition that a replayed batch overwrites, and summed on read.
"""
