"""Text helpers for report display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_label(metric: Column) -> Column:
    """``visits_depth_2plus`` -> ``Visits Depth 2plus``: '_' as space, each word capitalised."""
    return F.initcap(F.regexp_replace(metric, "_", " "))


def format_value(value: Column, unit: Column | None = None) -> Column:
    """A value with two decimals, followed by its unit when one is given."""
    text = F.format_string("%.2f", value)
    if unit is None:
        return text
    return F.when(unit.isNull(), text).otherwise(F.concat_ws(" ", text, unit))
