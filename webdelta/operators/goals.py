"""Per-goal statistics, goal coverage, common goals and dictionary labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webdelta.functions.change import ratio
from webdelta.functions.parsing import parse_id_list
from webdelta.functions.stats import normal_two_sided_p, two_proportion_z
from webdelta.operators.compare import pair_versions
from webdelta.operators.visits import goal_occurrences

GOAL_STAT_COLUMNS = ["version", "goal_id", "avg_steps", "avg_duration_sec"]


def goal_stats(visits: DataFrame) -> DataFrame:
    """Mean depth and duration of the visits reaching each goal, per version.

    Means run over goal occurrences (a goal reached twice in a visit weighs
    twice) and skip NULLs; both describe the whole visit.  Invalid goal
    elements form their own NULL group.  Hot goals are absorbed by the
    partial aggregate before the shuffle.
    """
    occ = goal_occurrences(visits, with_visit_measures=True)
    return (occ.groupBy("version", "goal_id")
            .agg(F.avg("hits_count").alias("avg_steps"),
                 F.avg("duration_sec").alias("avg_duration_sec"))
            .select(*GOAL_STAT_COLUMNS))


def distinct_goals(visits: DataFrame) -> DataFrame:
    """Distinct non-NULL (version, goal_id) pairs of the goal occurrences."""
    return (goal_occurrences(visits).where(F.col("goal_id").isNotNull())
            .select("version", "goal_id").distinct())


def goal_coverage(visits: DataFrame) -> DataFrame:
    """How many and which goals each version reached, ids ascending.

    The id lists hold a version's distinct goals, a dimension bounded by the
    counter's goal configuration; distinct pairs are formed first, with a
    shuffle by (version, goal), so the per-version gather only sees distinct ids.
    """
    versions = visits.select("version").distinct()
    lists = (distinct_goals(visits).groupBy("version")
             .agg(F.sort_array(F.collect_list("goal_id")).alias("goal_ids")))
    out = versions.join(lists, "version", "left").select(
        "version", F.coalesce("goal_ids", F.array().cast("array<bigint>")).alias("goal_ids"))
    return out.select("version", F.size("goal_ids").alias("goals_count"), "goal_ids")


def common_goals(visits: DataFrame, base: str = "v1", cand: str = "v2") -> DataFrame:
    """Distinct non-NULL goal ids reached in both versions."""
    occ = goal_occurrences(visits).where(
        F.col("goal_id").isNotNull() & F.col("version").isin(base, cand))
    return (occ.groupBy("goal_id")
            .agg(F.count_if(F.col("version") == base).alias("_a"),
                 F.count_if(F.col("version") == cand).alias("_b"))
            .where((F.col("_a") > 0) & (F.col("_b") > 0)).select("goal_id"))


def common_goal_stats(stats: DataFrame, base: str = "v1", cand: str = "v2") -> DataFrame:
    """Goal stats rows of both versions for goals present in both, stacked.

    Stats hold one row per (version, goal), so counting a goal's rows over a
    window partitioned by goal finds the common goals with a single shuffle.
    """
    scoped = stats.where(F.col("goal_id").isNotNull() & F.col("version").isin(base, cand))
    w = Window.partitionBy("goal_id")
    both = (F.max((F.col("version") == base).cast("int")).over(w)
            + F.max((F.col("version") == cand).cast("int")).over(w))
    return scoped.withColumn("_n", both).where(F.col("_n") == 2).select(*GOAL_STAT_COLUMNS)


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """One dictionary row per goal id: smallest name, then smallest description (NULL last).

    Text is kept exactly as stored.  The pick is a ``min`` over a struct, a
    partial aggregate.  NULL descriptions sort last via a flag in the struct.
    """
    pick = F.min(F.struct(F.col("goal_name"),
                          F.col("goal_description").isNull().alias("_nul"),
                          F.col("goal_description")))
    return (catalog.groupBy("goal_id").agg(pick.alias("_p"))
            .select("goal_id", F.col("_p.goal_name").alias("goal_name"),
                    F.col("_p.goal_description").alias("goal_description")))


def label_goals(goals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach dictionary names and descriptions; goals missing from the dictionary keep NULLs.

    The dictionary is a small dimension; adaptive execution broadcasts it
    into the join once its measured size is under the broadcast threshold,
    and keeps a shuffle join otherwise.
    """
    return (goals.select("goal_id").join(catalog_labels(catalog), "goal_id", "left")
            .select("goal_id", "goal_name", "goal_description"))


def goal_conversion_rates(visits: DataFrame) -> DataFrame:
    """Share of a version's visits that reached each goal at least once.

    A visit counts once per goal however often it reached it; invalid goal
    elements are left out.  The denominator is every visit row of the
    version, so rates of different goals are comparable.  Version totals are
    one row per version; adaptive execution broadcasts them into the join once
    their measured size is under the broadcast threshold.
    """
    reached = (visits.select("version", F.explode(F.array_distinct(parse_id_list("goal_ids")))
                             .alias("goal_id"))
               .where(F.col("goal_id").isNotNull()))
    counts = reached.groupBy("version", "goal_id").agg(F.count(F.lit(1)).alias("converting_visits"))
    totals = visits.groupBy("version").agg(F.count(F.lit(1)).alias("visits"))
    return counts.join(totals, "version").select(
        "version", "goal_id", "converting_visits", "visits",
        ratio(F.col("converting_visits"), F.col("visits"), 100.0).alias("conversion_rate"))


def goal_conversion_changes(rates: DataFrame, base: str = "v1", cand: str = "v2",
                            alpha: float = 0.05) -> DataFrame:
    """Change of each common goal's conversion rate, with a two-proportion z-test.

    ``is_significant`` is ``p_value < alpha``.
    """
    paired = pair_versions(rates, ["goal_id"], ["converting_visits", "visits", "conversion_rate"],
                           base, cand)
    x1, n1 = F.col("_a_converting_visits"), F.col("_a_visits")
    x2, n2 = F.col("_b_converting_visits"), F.col("_b_visits")
    z = two_proportion_z(x1, n1, x2, n2)
    p = normal_two_sided_p(z)
    a, b = F.col("_a_conversion_rate"), F.col("_b_conversion_rate")
    return paired.select(
        "goal_id", a.alias("v1_rate"), b.alias("v2_rate"),
        F.when(a != 0, (b - a) / F.abs(a) * 100).when(b != 0, F.lit(100.0))
        .otherwise(F.lit(0.0)).alias("change_percent"),
        z.alias("z_score"), p.alias("p_value"),
        F.coalesce(p < F.lit(alpha), F.lit(False)).alias("is_significant"))
