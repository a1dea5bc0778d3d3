"""How visitors move: counter coverage, goal funnels, page transitions, rebuilt visits, returning users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webdelta.functions.change import ratio
from webdelta.functions.parsing import parse_id_list, url_or_unknown
from webdelta.operators.visits import latest_state
from webdelta.session import scratch_path
from webdelta.sources.sinks import write_and_read

HIT_KEY = ["version", "watch_id"]


def _listed_hits(visits: DataFrame, *columns: str) -> DataFrame:
    """Each hit id once that visits list, per version and ``columns``."""
    ids = visits.select("version", *columns, F.explode(parse_id_list("watch_ids")).alias("watch_id"))
    return ids.where("watch_id is not null").distinct()


def counter_consistency(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Visits, listed hits and exported hits for every version and counter.

    A counter missing from one export shows as 0.  The row with counter NULL
    holds the hits that no visit lists.  Version labels, one per redesign, are
    the only values brought to the driver.
    """
    seen = visits.select("version").union(hits.select("version")).distinct()
    labels = F.array(*[F.lit(row["version"]) for row in seen.collect()]).cast("array<string>")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("visits", "listed_hits", "exported_hits")]
    grid = visits.select("counter_id").distinct().select(F.explode(labels).alias("version"), "counter_id", *nothing)
    unlisted = seen.select("version", F.lit(None).cast("long").alias("counter_id"), *nothing)
    visited = (visits.select("version", "counter_id", "visit_id").distinct()
               .groupBy("version", "counter_id").agg(F.count(F.lit(1)).alias("visits"))
               .select("version", "counter_id", "visits", *nothing[1:]))
    exported = hits.select(*HIT_KEY).distinct().withColumn("_exported", F.lit(1))
    matched = (_listed_hits(visits, "counter_id").join(exported, HIT_KEY, "full")
               .groupBy("version", "counter_id")
               .agg(F.count("counter_id").alias("listed_hits"), F.count("_exported").alias("exported_hits"))
               .select("version", "counter_id", nothing[0], "listed_hits", "exported_hits"))
    return (grid.union(unlisted).union(visited).union(matched).groupBy("version", "counter_id")
            .agg(*[F.sum(c).alias(c) for c in ("visits", "listed_hits", "exported_hits")]))


def goal_funnel_steps(visits: DataFrame) -> DataFrame:
    """For each goal, the entry pages of its converting visits and each page's share of them."""
    goals = F.array_distinct(parse_id_list("goal_ids"))
    reached = visits.select("version", url_or_unknown("start_url").alias("start_url"), F.explode(goals).alias("goal_id"))
    reached = reached.where("goal_id is not null")
    pages = reached.groupBy("version", "goal_id", "start_url").agg(F.count(F.lit(1)).alias("converting_visits"))
    totals = reached.groupBy("version", "goal_id").agg(F.count(F.lit(1)).alias("goal_visits"))
    return pages.join(totals, ["version", "goal_id"]).select(
        "version", "goal_id", "start_url", "converting_visits", "goal_visits",
        ratio(F.col("converting_visits"), F.col("goal_visits"), 100.0).alias("share"))


def pages_in_order(visits: DataFrame, hits: DataFrame, *columns: Column) -> DataFrame:
    """The pages of each visit: version, visit_id, place, url and ``columns`` of the visit.

    The latest state of each visit counts.  Listed hits that were not exported
    are passed over, so their neighbours become adjacent.

    Copies of a hit are dropped once the pages of a visit are in order, where a
    copy follows its like, so no task keeps a table of all the hits it reads.
    The visits are dealt over all of the session's shuffle partitions: URLs
    compress so well that partitions merged by their size on disk would need
    over ten times that size in memory.
    """
    latest = latest_state(visits.select("version", "visit_id", "watch_ids", "loaded_at", *columns),
                          ["version", "visit_id"], "loaded_at").drop("loaded_at")
    steps = latest.select("*", F.posexplode(parse_id_list("watch_ids")).alias("place", "watch_id")).drop("watch_ids")
    parts = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = (steps.join(hits.select(*HIT_KEY, url_or_unknown("url").alias("url")), HIT_KEY)
             .repartition(parts, "version", "visit_id"))
    before = F.lag("place").over(Window.partitionBy("version", "visit_id").orderBy("place"))
    return pages.withColumn("_copy", F.equal_null(before, F.col("place"))).where("not _copy").drop("_copy")


def page_transitions(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """How often visitors went from one page to the next, per version.

    The counts are written before each page's total is joined to them, so
    that a page with very many targets needs no task of its own.
    """
    in_visit = Window.partitionBy("version", "visit_id").orderBy("place")
    moves = (pages_in_order(visits, hits).withColumnRenamed("url", "from_url")
             .withColumn("to_url", F.lead("from_url").over(in_visit)).where("to_url is not null"))
    counts = (moves.groupBy("version", "visit_id", "from_url", "to_url").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("version", "from_url", "to_url")
              .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("visits")))
    spark = visits.sparkSession
    counts = write_and_read(spark, counts, scratch_path(spark, "page-transitions"))
    leaving = counts.groupBy("version", "from_url").agg(F.sum("transitions").alias("leaving"))
    return counts.join(leaving, ["version", "from_url"]).select(
        *counts.columns, ratio(F.col("transitions"), F.col("leaving"), 100.0).alias("share"))


def recover_missing_visits(visits: DataFrame, hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits rebuilt from the hits that no exported visit lists.

    A client's hit more than ``gap_minutes`` after the one before starts a new
    visit.  Hits without client or time cannot be placed and are left out.
    Hits are put in order within each client's days, and only one row per day
    is compared across days, so a crawler's hits spread over many tasks.
    """
    orphans = (hits.where("client_id is not null and hit_ts is not null")
               .select(*HIT_KEY, "client_id", "hit_ts", "url", F.to_date("hit_ts").alias("_day")).distinct()
               .join(_listed_hits(visits), HIT_KEY, "left_anti"))
    client = ["version", "client_id"]
    in_day = Window.partitionBy(*client, "_day").orderBy("hit_ts", "watch_id")
    over_days = Window.partitionBy(*client).orderBy("_day")

    def starts_visit(previous: Column, current: str) -> Column:
        return F.coalesce((previous + F.expr(f"interval {gap_minutes} minutes") < F.col(current)).cast("int"), F.lit(0))

    numbered = (orphans.withColumn("_starts", starts_visit(F.lag("hit_ts").over(in_day), "hit_ts"))
                .withColumn("_visit", F.sum("_starts").over(in_day)))
    days = (numbered.groupBy(*client, "_day")
            .agg(F.min("hit_ts").alias("_first"), F.max("hit_ts").alias("_last"), F.sum("_starts").alias("_within"))
            .withColumn("_starts", starts_visit(F.lag("_last").over(over_days), "_first"))
            .select(*client, "_day", (F.sum(F.col("_starts") + F.col("_within")).over(over_days) - F.col("_within")).alias("_before")))
    rebuilt = (numbered.join(days, [*client, "_day"]).groupBy(*client, (F.col("_before") + F.col("_visit")).alias("_visit"))
               .agg(F.array_sort(F.collect_list(F.struct("hit_ts", "watch_id", "url"))).alias("hits")))
    first, last, n = F.get("hits", F.lit(0)), F.element_at("hits", -1), F.size("hits")
    return rebuilt.select(
        "version", "client_id", first["hit_ts"].alias("start_ts"), last["hit_ts"].alias("end_ts"),
        (F.timestamp_diff("MICROSECOND", first["hit_ts"], last["hit_ts"]) / 1e6).alias("duration_sec"),
        F.col("hits.watch_id").alias("watch_ids"), n.alias("hits_count"), (n == 1).alias("is_bounce"),
        url_or_unknown(first["url"]).alias("start_url"), url_or_unknown(last["url"]).alias("end_url"))


def user_return_cohorts(visits: DataFrame) -> DataFrame:
    """Share of each day's first-time users who are active again so many days later.

    A user's active days are gathered as a set, never more than the days the export spans.
    """
    users = (visits.where("client_id is not null and visit_date is not null").groupBy("version", "client_id")
             .agg(F.min("visit_date").alias("cohort_date"), F.collect_set("visit_date").alias("days")))
    active = users.select("version", "cohort_date", F.explode("days").alias("day"))
    counts = (active.groupBy("version", "cohort_date", F.date_diff("day", "cohort_date").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("users")))
    cohort = Window.partitionBy("version", "cohort_date")
    counted = counts.withColumn("cohort_users", F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(cohort))
    return counted.select("*", ratio(F.col("users"), F.col("cohort_users"), 100.0).alias("return_rate"))
