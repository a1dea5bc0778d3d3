"""Where visitors' paths lead: the chance that a visit on a page still ends in a goal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webdelta.functions.parsing import id_list_length
from webdelta.operators.journeys import pages_in_order
from webdelta.session import scratch_path
from webdelta.sources.sinks import write_and_read


def _written(df: DataFrame, purpose: str) -> DataFrame:
    return write_and_read(df.sparkSession, df, scratch_path(df.sparkSession, purpose))


def page_chain(visits: DataFrame, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages of all visits, and the share of moves that leads from page to page.

    Pages: page (a number), version, url, views, entries (visits that start
    there) and goal_share (moves that end in a goal).  Links: page, to_page, share.
    """
    in_visit = Window.partitionBy("version", "visit_id").orderBy("place")
    moves = pages_in_order(visits, hits, (id_list_length("goal_ids") > 0).alias("converts")).select(
        "version", "url", F.lead("url").over(in_visit).alias("to_url"),
        F.lag("url").over(in_visit).isNull().alias("first"), "converts")
    pairs = _written(moves.groupBy("version", "url", "to_url").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if("first").alias("entries"),
        F.count_if(F.col("to_url").isNull() & F.col("converts")).alias("goals")), "page-pairs")
    pages = _written(pairs.groupBy("version", "url").agg(
        F.sum("moves").alias("views"), F.sum("entries").alias("entries"),
        (F.sum("goals") / F.sum("moves")).alias("goal_share"))
        .withColumn("page", F.monotonically_increasing_id()), "pages")
    to = pages.select("version", F.col("url").alias("to_url"), F.col("page").alias("to_page"))
    links = pairs.join(pages.select("version", "url", "page", "views"), ["version", "url"]).join(to, ["version", "to_url"])
    return pages, _written(links.select("page", "to_page", (F.col("moves") / F.col("views")).alias("share")), "page-links")


def page_goal_probability(visits: DataFrame, hits: DataFrame, error: float = 5e-4) -> DataFrame:
    """For each page, the chance that a path from it ends in a goal if only the present page decides the next.

    The chances solve ``chance = goal_share + sum(share * chance of next page)``.
    Sweeps over the links approach them:

    * The first sweeps add up the paths that reach a goal within so many moves.
      They give a lower bound, and go on until no further page can reach a goal.
    * Later sweeps start from that bound.  Averaged over the first pages of a
      version's visits, the exact chances equal the share of visits that
      convert.  Each sweep restores that mean by adding a multiple of the last
      term of the first sum, whose shape is close to that of what is missing.
      This saves over half of the sweeps.  Should as many sweeps as the first
      step took bring no progress, it stops; plain sweeps always converge.

    If a sweep changes no chance by more than ``error / n`` of a lower bound made
    of ``n`` sweeps, every chance is within ``error`` of its exact value, in
    proportion to that value.  Each sweep is one join and one aggregation
    whose result is written, so a lost executor costs part of one sweep.
    """
    pages, links = page_chain(visits, hits)

    def look_ahead(state: DataFrame, column: str) -> DataFrame:
        """Add ``ahead``: the mean of ``column`` over the next pages, ends counting as 0."""
        following = state.select(F.col("page").alias("to_page"), F.col(column).alias("_value"))
        ahead = links.join(following, "to_page").groupBy("page").agg(F.sum(F.col("share") * F.col("_value")).alias("ahead"))
        return state.join(ahead, "page", "left").withColumn("ahead", F.coalesce("ahead", F.lit(0.0)))

    fixed = ["page", "version", "views", "entries", "goal_share"]
    state = pages.select(*fixed, F.col("goal_share").alias("step"), F.col("goal_share").alias("least"), F.lit(True).alias("new"))
    sweeps = 1
    while not state.where("new").isEmpty():
        state = _written(look_ahead(state, "step").select(
            *fixed, F.col("ahead").alias("step"), (F.col("least") + F.col("ahead")).alias("least"),
            ((F.col("least") == 0) & (F.col("ahead") > 0)).alias("new")), "goal-paths")
        sweeps += 1

    fixed += ["least", "step"]
    state = state.select(*fixed, F.col("least").alias("chance"))
    change = best = float("inf")
    idle, correct = 0, True
    while change > error / sweeps:
        chance = F.col("goal_share") + F.col("ahead")
        swept = _written(look_ahead(state, "chance").select(
            *fixed, chance.alias("chance"),
            F.when(F.col("least") > 0, F.abs(chance - F.col("chance")) / F.col("least")).alias("change")), "goal-chances")
        change = swept.agg(F.coalesce(F.max("change"), F.lit(0.0))).first()[0]
        idle = idle + 1 if change >= best else 0
        best = min(best, change)
        correct = correct and idle < sweeps
        state = swept.drop("change")
        if correct:
            missing = F.sum(F.col("views") * F.col("goal_share") - F.col("entries") * F.col("chance"))
            weight = F.sum(F.col("entries") * F.col("step"))
            factors = swept.groupBy("version").agg(F.when(weight > 0, missing / weight).otherwise(0.0).alias("factor"))
            state = state.join(factors, "version").select(
                *fixed, (F.col("chance") + F.col("factor") * F.col("step")).alias("chance"))
    state = swept
    return pages.select("page", "version", "url", "views").join(state.select("page", "chance"), "page").select(
        "version", "url", "views", F.col("chance").alias("goal_probability"))
