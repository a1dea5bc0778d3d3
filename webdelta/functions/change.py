"""Percent-change formulas, thresholds and severity grades.

Three change formulas are in use and they differ on purpose:

* ``metric_change_pct`` compares site, URL and page metrics;
* ``goal_change_pct`` compares goal means and treats a zero baseline as +100;
* ``abs_change_pct`` is the dashboard's size of change, recomputed from values.

The operation order follows the definitions, so results agree to the last bit
(for 1.0 -> 1.3 the first gives 30.000000000000004, the last 30.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 20.0
CRITICAL_ABOVE = 70.0
SERIOUS_FROM = 30.0


def _missing(*cols: Column) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNull() | F.isnan(c)
    return cond


def metric_change_pct(a: Column, b: Column) -> Column:
    """``(b - a) / |a| * 100``; a zero baseline gives 100 when ``b != 0``, else 0; NULL or NaN gives NULL."""
    return (F.when(_missing(a, b), F.lit(None).cast("double"))
            .when(a != 0, (b - a) / F.abs(a) * 100)
            .when(b != 0, F.lit(100.0))
            .otherwise(F.lit(0.0)))


def goal_change_pct(a: Column, b: Column) -> Column:
    """``(b - a) / a * 100``; a zero baseline always gives 100, even when ``b`` is 0."""
    return (F.when(_missing(a, b), F.lit(None).cast("double"))
            .when(a != 0, (b - a) / a * 100)
            .otherwise(F.lit(100.0)))


def abs_change_pct(a: Column, b: Column) -> Column:
    """``|100 - (b * 100) / a|``; NULL when ``a`` is 0 or either value is missing."""
    return F.when(~_missing(a, b) & (a != 0), F.abs(100 - (b * 100) / a))


def is_significant(change: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``|change| > threshold`` strictly; a NULL change is not significant."""
    return F.coalesce(F.abs(change) > F.lit(float(threshold)), F.lit(False))


def severity(abs_change: Column) -> Column:
    """'critical' above 70, 'serious' from 30 to 70 inclusive, 'minor' below 30, else NULL."""
    return (F.when(abs_change > CRITICAL_ABOVE, F.lit("critical"))
            .when(abs_change >= SERIOUS_FROM, F.lit("serious"))
            .when(abs_change < SERIOUS_FROM, F.lit("minor")))


def change_sign(a: Column, b: Column) -> Column:
    """'+' when the candidate value is larger, '-' otherwise; NULL when either is NULL."""
    return F.when(a.isNotNull() & b.isNotNull(),
                  F.when(b > a, F.lit("+")).otherwise(F.lit("-")))


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` as double, 0 when the denominator is 0."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if scale != 1.0:
        q = q * F.lit(scale)
    return F.coalesce(q, F.lit(0.0))
