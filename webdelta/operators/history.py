"""How figures stood on earlier days, and users of any range of days from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webdelta.functions.change import ratio
from webdelta.operators.site import visit_measures

THETA_LG_K = 14  # standard error 0.8 %, exact up to 16,384 users


def visit_totals_as_of(visits: DataFrame) -> DataFrame:
    """Each version's visit totals as known at the end of every day from its first to its last load.

    A visit's later export adds the difference to its earlier one, so only these
    changes are added up; the running sums span one row per version and day.
    """
    measured = visit_measures(visits, ["version", "visit_id", "loaded_at"]).select(
        "version", "visit_id", "loaded_at", F.to_date("loaded_at").alias("as_of"), F.struct(
            F.lit(1).alias("total_visits"), F.col("is_new_user").cast("long").alias("new_users"),
            F.coalesce((F.col("_n") == 1).cast("int"), F.lit(0)).alias("visits_depth_1"),
            F.coalesce("_d", F.lit(0.0)).alias("duration")).alias("now"))
    daily = measured.groupBy("version", "visit_id", "as_of").agg(F.max_by("now", "loaded_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("version", "visit_id").orderBy("as_of"))
    names = ["total_visits", "new_users", "visits_depth_1", "duration"]
    changes = (daily.withColumn("before", before).groupBy("version", "as_of")
               .agg(*[F.sum(F.col(f"now.{c}") - F.coalesce(f"before.{c}", F.lit(0))).alias(c) for c in names]))
    calendar = changes.groupBy("version").agg(
        F.explode(F.sequence(F.min("as_of"), F.max("as_of"))).alias("as_of"))
    so_far = Window.partitionBy("version").orderBy("as_of")
    totals = calendar.join(changes, ["version", "as_of"], "left").select(
        "version", "as_of", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in names])
    return totals.select(
        "version", "as_of", "total_visits", "new_users", "visits_depth_1",
        (F.col("total_visits") - F.col("visits_depth_1")).alias("visits_depth_2plus"),
        ratio(F.col("duration"), F.col("total_visits")).alias("session_duration_sec"))


def daily_users(hits: DataFrame) -> DataFrame:
    """One theta sketch of the clients of each version and day: a summary of bounded size."""
    return (hits.where("client_id is not null and hit_ts is not null")
            .groupBy("version", F.to_date("hit_ts").alias("day"))
            .agg(F.theta_sketch_agg("client_id", THETA_LG_K).alias("users")))


def users_by_date_range(daily: DataFrame) -> DataFrame:
    """Estimated distinct users of every range of days, from the summaries of ``daily_users``.

    For each first day the sketches of the following days are united one after
    another, so a range costs one union more than the range before it.
    """
    later = daily.select("version", F.col("day").alias("to_day"), "users")
    ranges = daily.select("version", F.col("day").alias("from_day")).join(later, "version").where("from_day <= to_day")
    until = Window.partitionBy("version", "from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
    united = F.theta_union_agg("users", THETA_LG_K).over(until)
    return ranges.select("version", "from_day", "to_day", F.theta_sketch_estimate(united).cast("double").alias("users_estimate"))


def shared_users(daily: DataFrame, base: str, cand: str) -> DataFrame:
    """Estimated users seen in both versions, from the same summaries: one row (users_estimate)."""
    of = lambda version: F.theta_union_agg(F.when(F.col("version") == version, F.col("users")), THETA_LG_K)
    both = daily.agg(of(base).alias("a"), of(cand).alias("b"))
    return both.select(F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("users_estimate"))
