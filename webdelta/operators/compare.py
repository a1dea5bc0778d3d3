"""Version comparison: pairing baseline and candidate values, changes, significance."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webdelta.functions.change import (
    DEFAULT_THRESHOLD, goal_change_pct, is_significant, metric_change_pct,
)
from webdelta.functions.stats import normal_two_sided_p, two_proportion_z

ChangeFn = Callable[[Column, Column], Column]


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    """Numeric (integral or fractional) columns of ``df`` in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def pair_versions(df: DataFrame, keys: list[str], metrics: list[str], base: str,
                  cand: str, carry: list[str] = ()) -> DataFrame:
    """Baseline and candidate values of each metric side by side, one row per key.

    ``df`` has one row per ``keys`` + ``version`` (repeated rows must be
    copies).  A single aggregation grouped by ``keys`` gathers both versions,
    so there is one shuffle and no self-join; keys missing a version drop out.
    ``carry`` columns are taken from the baseline row.
    """
    is_a, is_b = F.col("version") == base, F.col("version") == cand
    aggs = [F.count_if(is_a).alias("_rows_a"), F.count_if(is_b).alias("_rows_b")]
    for c in carry:
        aggs.append(F.max(F.when(is_a, F.col(c))).alias(c))
    for m in metrics:
        v = F.col(m).cast("double")
        aggs.append(F.max(F.when(is_a, v)).alias(f"_a_{m}"))
        aggs.append(F.max(F.when(is_b, v)).alias(f"_b_{m}"))
    scoped = df.where(F.col("version").isin(base, cand))
    grouped = scoped.groupBy(*keys).agg(*aggs) if keys else scoped.agg(*aggs)
    return grouped.where((F.col("_rows_a") > 0) & (F.col("_rows_b") > 0)).drop("_rows_a", "_rows_b")


def unpivot_pairs(paired: DataFrame, keys: list[str], metrics: list[str],
                  carry: list[str] = ()) -> DataFrame:
    """Turn the side-by-side pairs into rows of (keys, metric, v1_value, v2_value)."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"),
                                 F.col(f"_a_{m}").alias("v1_value"),
                                 F.col(f"_b_{m}").alias("v2_value")) for m in metrics])
    return paired.select(*keys, *carry, F.inline(entries))


def compare_versions(df: DataFrame, keys: list[str], metrics: list[str], base: str = "v1",
                     cand: str = "v2", threshold: float = DEFAULT_THRESHOLD,
                     change: ChangeFn = metric_change_pct, carry: list[str] = ()) -> DataFrame:
    """One row per key and metric with both values, the percent change and a significance flag."""
    long = unpivot_pairs(pair_versions(df, keys, metrics, base, cand, carry), keys, metrics, carry)
    chg = change(F.col("v1_value"), F.col("v2_value"))
    return long.select(*keys, *carry, "metric", "v1_value", "v2_value",
                       chg.alias("change_percent"),
                       is_significant(chg, threshold).alias("is_significant"))


def compare_site_metrics(site: DataFrame, base: str = "v1", cand: str = "v2",
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every numeric column of the wide site metrics, compared between two versions.

    String columns (top pages) are skipped.  No rows unless both versions
    have a row.
    """
    return compare_versions(site, [], numeric_columns(site), base, cand, threshold)


def compare_stored_metrics(stored: DataFrame, base: str = "v1", cand: str = "v2",
                           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Changes of every numeric metric of stored runs that have both versions.

    ``stored`` has one row per run and version; copies of a row count once.
    Columns beyond the usual metrics are compared too, text columns are not.
    """
    metrics = [f.name for f in stored.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name != "run_id"]
    of = lambda version, name: F.max(F.when(F.col("version") == version, F.col(name).cast("double")))
    runs = stored.where(F.col("version").isin(base, cand)).groupBy("run_id").agg(
        F.count_distinct("version").alias("_versions"),
        F.array(*[F.struct(F.lit(m).alias("metric"), of(base, m).alias("v1_value"), of(cand, m).alias("v2_value"))
                  for m in metrics]).alias("_metrics"))
    rows = runs.where("_versions = 2").select("run_id", F.inline("_metrics"))
    change = metric_change_pct(F.col("v1_value"), F.col("v2_value"))
    return (rows.withColumn("change_percent", change)
            .withColumn("is_significant", is_significant(F.col("change_percent"), threshold)))


def significant_only(cmp: DataFrame) -> DataFrame:
    """Rows flagged significant, without the flag."""
    return cmp.where("is_significant").drop("is_significant")


def compare_goal_stats(goal_stats: DataFrame, base: str = "v1", cand: str = "v2",
                       threshold: float = DEFAULT_THRESHOLD,
                       change: ChangeFn = goal_change_pct) -> DataFrame:
    """Mean depth and duration of each goal present in both versions, compared.

    The goal formula treats a zero baseline as +100 even when the candidate is
    also 0; pass ``metric_change_pct`` for the symmetric rule.  NULL goal ids
    never pair.
    """
    stats = goal_stats.where(F.col("goal_id").isNotNull())
    return compare_versions(stats, ["goal_id"], ["avg_steps", "avg_duration_sec"],
                            base, cand, threshold, change)


def significant_goal_metrics(goal_cmp: DataFrame) -> DataFrame:
    """Per goal with a significant change, only its significant metrics, sorted by metric."""
    item = F.struct("metric", "v1_value", "v2_value", "change_percent")
    return (goal_cmp.where("is_significant").groupBy("goal_id")
            .agg(F.array_sort(F.collect_list(item)).alias("metrics")))


def change_counts(site_cmp: DataFrame, goal_cmp: DataFrame) -> DataFrame:
    """Compared and significant counts: site metrics, and goals with any significant metric."""
    site = site_cmp.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if("is_significant").alias("significant"))
    goals = (goal_cmp.groupBy("goal_id").agg(F.bool_or("is_significant").alias("_any"))
             .agg(F.count(F.lit(1)).alias("total"), F.count_if("_any").alias("significant")))
    return (site.select(F.lit("site").alias("scope"), "total", "significant")
            .unionByName(goals.select(F.lit("goals").alias("scope"), "total", "significant")))


def compare_page_stats(pages: DataFrame, measures: list[str], base: str = "v1",
                       cand: str = "v2", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each page's measures compared between two versions; page name from the baseline row."""
    return compare_versions(pages, ["page_id"], measures, base, cand, threshold,
                            metric_change_pct, carry=["page"])


def rate_tests(totals: DataFrame, rates: dict[str, str], base: str = "v1",
               cand: str = "v2") -> DataFrame:
    """Two-proportion z-tests for visit rates between two versions.

    ``rates`` maps a rate name to the column holding its successes; the trials
    are ``total_visits``.  Every rate gets a row; proportions, z and p are
    NULL when a version has no visits.  The pooled proportion gives the
    standard error; the p-value is the two-sided normal tail.
    """
    is_a, is_b = F.col("version") == base, F.col("version") == cand
    cols = ["total_visits"] + sorted(set(rates.values()))
    sides = totals.agg(*[F.max(F.when(is_a, F.col(c))).alias(f"_a_{c}") for c in cols],
                       *[F.max(F.when(is_b, F.col(c))).alias(f"_b_{c}") for c in cols])
    entries = F.array(*[F.struct(F.lit(name).alias("metric"),
                                 F.col(f"_a_{col}").alias("x1"), F.col(f"_b_{col}").alias("x2"))
                        for name, col in rates.items()])
    rows = sides.select(F.coalesce(F.col("_a_total_visits"), F.lit(0)).alias("n1"),
                        F.coalesce(F.col("_b_total_visits"), F.lit(0)).alias("n2"), F.inline(entries))
    n1, n2, x1, x2 = F.col("n1"), F.col("n2"), F.col("x1"), F.col("x2")
    ok = (n1 > 0) & (n2 > 0)
    z = two_proportion_z(x1, n1, x2, n2)
    return rows.select("metric", F.when(n1 > 0, x1 / n1).alias("p1"),
                       F.when(n2 > 0, x2 / n2).alias("p2"),
                       F.when(ok, z).alias("z_score"), normal_two_sided_p(F.when(ok, z)).alias("p_value"))
