"""What moved a metric between versions, and how sure a change is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdelta.functions.parsing import url_or_unknown
from webdelta.operators.compare import compare_goal_stats
from webdelta.operators.goals import goal_stats
from webdelta.operators.site import visit_measures
from webdelta.operators.visits import goal_occurrences

DRAWS = 2000
ROWS_AT_ONCE = 500
MOST_HELD = 500

# Sums and their scale behind each metric that is a mean over visits.
MEANS = {"bounce_rate": ("bounces", 100.0), "new_user_rate": ("new_users", 100.0), "session_duration_sec": ("duration", 1.0)}
GOAL_MEASURES = {"avg_steps": "hits_count", "avg_duration_sec": "duration_sec"}


def metric_change_drivers(visits: DataFrame, base: str = "v1", cand: str = "v2") -> DataFrame:
    """Contribution of each entry page, counter and user type to the change of three visit metrics.

    ``rate_effect`` is what a value's own mean changed, ``mix_effect`` what its
    share of the visits changed.  Visits are added up by all dimensions at once
    in one scan; each dimension then adds up those sums.
    """
    is_b = F.col("version") == cand
    dimensions = ["start_url", "counter_id", "is_new_user"]
    measured = (visit_measures(visits.where(F.col("version").isin(base, cand)), ["version", "start_url", "counter_id"])
                .withColumn("start_url", url_or_unknown("start_url")))
    summed = measured.groupBy("version", *dimensions).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_n") == 1).alias("bounces"),
        F.sum("is_new_user").alias("new_users"), F.coalesce(F.sum("_d"), F.lit(0.0)).alias("duration"))
    names = ["n", "bounces", "new_users", "duration"]
    values = summed.select("version", *names, F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])))
    pair = lambda prefix: [F.sum(F.when(is_b if side == "2" else ~is_b, F.col(c)).otherwise(0)).alias(f"{prefix}{c}{side}")
                           for c in names for side in ("1", "2")]
    own = values.groupBy("dimension", "value").agg(*pair(""))
    whole = own.groupBy("dimension").agg(*[F.sum(f"{c}{side}").alias(f"all_{c}{side}") for c in names for side in ("1", "2")])
    both = own.join(whole.where("all_n1 > 0 and all_n2 > 0"), "dimension")
    mean = lambda total, n, scale: F.try_divide(F.col(total).cast("double"), F.col(n)) * scale
    rows = both.select("dimension", "value", (F.col("n1") / F.col("all_n1")).alias("share1"), (F.col("n2") / F.col("all_n2")).alias("share2"),
                       F.inline(F.array(*[F.struct(
                           F.lit(metric).alias("metric"), mean(f"{c}1", "n1", scale).alias("mean1"), mean(f"{c}2", "n2", scale).alias("mean2"),
                           (mean(f"all_{c}1", "all_n1", scale) + mean(f"all_{c}2", "all_n2", scale)).alias("overall"))
                           for metric, (c, scale) in MEANS.items()])))
    first, second = F.coalesce("mean1", "mean2"), F.coalesce("mean2", "mean1")
    return rows.select(
        "metric", "dimension", "value", "share1", "share2", "mean1", "mean2",
        ((second - first) * (F.col("share1") + F.col("share2")) / 2).alias("rate_effect"),
        ((F.col("share2") - F.col("share1")) * (first + second - F.col("overall")) / 2).alias("mix_effect"))


def draw_weights(keys: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """How often each key (uint64) occurs in each random draw: Poisson numbers with mean 1, fixed by the key alone."""
    mixed = keys[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    chance = (mixed >> np.uint64(33)).astype(np.uint32)
    at_most = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    return sum((chance >= np.uint32(min(p, 1) * (2**31 - 1))).astype(np.uint8) for p in at_most)


def _drawn_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted sums and counts of both measures per version, goal and draw."""
    held = {}

    def rows() -> Iterator[pd.DataFrame]:
        for (version, goal_id), sums in held.items():
            yield pd.DataFrame({"version": version, "goal_id": goal_id, "draw": np.arange(DRAWS, dtype=np.int32),
                                **{f"s{i}": row for i, row in enumerate(sums)}})

    for frame in frames:
        for start in range(0, len(frame), ROWS_AT_ONCE):
            part = frame.iloc[start:start + ROWS_AT_ONCE]
            weights = draw_weights(part["key"].to_numpy().astype(np.uint64)).astype(np.float64)
            measures = part[list(GOAL_MEASURES.values())].to_numpy(np.float64)
            columns = np.column_stack([np.nan_to_num(measures), ~np.isnan(measures)])
            for group, places in part.groupby(["version", "goal_id"]).indices.items():
                held[group] = held.get(group, 0) + columns[places].T @ weights[places]
        if len(held) >= MOST_HELD:
            yield from rows()
            held.clear()
    yield from rows()


def goal_change_intervals(visits: DataFrame, base: str = "v1", cand: str = "v2") -> DataFrame:
    """95 % intervals around each goal's change in mean depth and duration, by a Poisson bootstrap.

    All rows of a visit are drawn together, as often as a hash of its id says, so
    every task draws alike and one pass over the visits serves all draws.
    """
    reached = (goal_occurrences(visits.where(F.col("version").isin(base, cand)), with_visit_measures=True)
               .where("goal_id is not null"))
    keyed = reached.select("version", "goal_id", F.xxhash64("version", "visit_id").alias("key"), "hits_count", "duration_sec")
    sums = keyed.mapInPandas(_drawn_sums, "version string, goal_id long, draw int, s0 double, s1 double, s2 double, s3 double")
    of = lambda version, i: F.sum(F.when(F.col("version") == version, F.col(f"s{i}")))
    change = lambda i: F.try_divide(of(cand, i), of(cand, i + 2)) - F.try_divide(of(base, i), of(base, i + 2))
    drawn = sums.groupBy("goal_id", "draw").agg(*[change(i).alias(m) for i, m in enumerate(GOAL_MEASURES)])
    limits = lambda m: F.percentile(m, F.array(F.lit(0.025), F.lit(0.975)))
    intervals = drawn.groupBy("goal_id").agg(*[limits(m).alias(m) for m in GOAL_MEASURES]).select(
        "goal_id", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("limits")) for m in GOAL_MEASURES])))
    seen = reached.select("version", "goal_id", "visit_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).isNotNull().alias("known")) for m, c in GOAL_MEASURES.items()])))
    counts = (seen.where("known").select("version", "goal_id", "metric", "visit_id").distinct().groupBy("goal_id", "metric")
              .agg(F.count_if(F.col("version") == base).alias("visits1"), F.count_if(F.col("version") == cand).alias("visits2")))
    compared = compare_goal_stats(goal_stats(visits), base, cand)
    difference = F.col("v2_value") - F.col("v1_value")
    limit = lambda i: F.when(difference.isNotNull(), F.get("limits", F.lit(i)))
    return (compared.join(intervals, ["goal_id", "metric"], "left").join(counts, ["goal_id", "metric"], "left")
            .select("goal_id", "metric", "v1_value", "v2_value", difference.alias("difference"),
                    F.coalesce("visits1", F.lit(0)).alias("visits1"), F.coalesce("visits2", F.lit(0)).alias("visits2"),
                    limit(0).alias("low"), limit(1).alias("high")))
