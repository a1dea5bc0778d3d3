"""Statistical helpers that Spark SQL lacks as built-in functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMS = 60


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal tail probability of ``z``: ``erfc(|z| / sqrt(2))``.

    Near zero the power series of the error function is summed, farther out its
    continued fraction; both from the last term back, as plain column
    expressions.  The relative error is below 1e-10.  NULL ``z`` gives NULL.
    """
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    terms = F.sequence(F.lit(TERMS), F.lit(1), F.lit(-1))
    series = F.aggregate(terms, F.lit(1.0), lambda done, n: 1 + done * 2 * x * x / (2 * n + 1))
    fraction = F.aggregate(terms, x, lambda done, n: x + n / 2 / done)
    bell = F.exp(-x * x) / F.lit(math.sqrt(math.pi))
    return F.when(x < 2, 1 - 2 * x * bell * series).otherwise(bell / fraction)


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Pooled two-proportion z statistic of ``x2/n2`` against ``x1/n1``.

    NULL when either sample is empty or the pooled variance is 0.
    """
    ok = (n1 > 0) & (n2 > 0)
    p1, p2 = x1 / n1, x2 / n2
    pooled = (x1 + x2) / (n1 + n2)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    return F.when(ok & (se > 0), (p2 - p1) / se)
