"""Approximate answers with stated error: distinct users, heavy-hitter pages, quantiles.

* Distinct counts use HLL sketches (``hll_sketch_agg``) with 2^14 buckets:
  relative standard error under 1%, so 5% is a six-sigma bound; below a few
  hundred values the sketch keeps exact coupons and the count is exact.
* Quantiles use ``percentile_approx`` with accuracy 10,000: rank error
  at most n/10,000.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), whose
  size does not depend on the number of distinct URLs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdelta.functions.parsing import parse_duration, site_match_filter

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(df: DataFrame, keys: list, value: str, out: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group, from mergeable HLL sketches."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)).cast("long").alias(out))


def approx_unique_users(hits: DataFrame) -> DataFrame:
    """Estimated distinct clients per version and hit date (NULL time gives day NULL)."""
    return approx_distinct(hits, ["version", F.to_date("hit_ts").alias("day")],
                           "client_id", "users_estimate")


def approx_url_reach(hits: DataFrame, pattern: str) -> DataFrame:
    """Estimated distinct clients per site URL and version."""
    site = hits.where(site_match_filter("url", pattern))
    return approx_distinct(site, ["version", "url"], "client_id", "users_estimate")


def duration_quantiles(visits: DataFrame, qs: tuple = DEFAULT_QUANTILES) -> DataFrame:
    """Approximate quantiles of parsed visit durations per version (NULL durations left out)."""
    d = parse_duration("duration_sec")
    agg = visits.groupBy("version").agg(
        F.percentile_approx(d, list(qs), QUANTILE_ACCURACY).alias("_v"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    rows = F.transform(q_arr, lambda q, i: F.struct(q.alias("q"),
                                                    F.get(F.col("_v"), i).alias("duration_sec")))
    return agg.select("version", F.inline(rows))


def approx_top_pages(hits: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """URLs holding at least ``support`` of a version's page views, in one pass.

    A frequent-items sketch per version tracks ``10 / error`` URLs, whatever
    their number, which keeps each estimate within half of ``error`` of the
    version's page views.  So a cut-off at ``support - error / 2`` keeps every
    URL at ``support`` or above and none below ``support - error``.
    """
    most, tracked = math.ceil(1 / (support - error)), math.ceil(10 / error)
    top = (hits.where(F.col("page_view_id").isNotNull()).groupBy("version")
           .agg(F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(url, {most}, {tracked})").alias("_top")))
    return (top.select("version", "_total", F.inline("_top").alias("url", "views_estimate"))
            .where(F.col("views_estimate") >= F.col("_total") * F.lit(support - error / 2))
            .select("version", "url", "views_estimate"))
