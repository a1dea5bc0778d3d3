"""DataFrame -> DataFrame building blocks of the metric jobs.

Operators never collect to the driver; versions, thresholds, ``k`` and the
site pattern are parameters.  Aggregates are per ``version`` unless stated,
and all versions of a table run in one plan.
"""
