"""Site-wide metrics per version: totals, users, top pages and derived ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webdelta.functions.change import ratio
from webdelta.functions.parsing import id_list_length, parse_duration, url_or_unknown
from webdelta.sources.frames import combine_by_key

KEY_METRICS = [
    "total_visits", "total_hits", "unique_users", "new_users", "new_user_rate",
    "bounce_rate", "pages_per_visit", "deep_visits_rate", "hits_per_user",
    "visits_per_user",
]

SITE_METRIC_COLUMNS = [
    "version", "total_visits", "total_hits", "unique_users", "new_users",
    "visits_depth_1", "visits_depth_2plus", "top_pages_count", "top_landing_page",
    "top_exit_page", "new_user_rate", "bounce_rate", "pages_per_visit",
    "user_engagement", "deep_visits_rate", "hits_per_user", "visits_per_user",
    "avg_pages", "session_duration_sec",
]

GOAL_TOTAL_COLUMNS = ["goal_visits_total", "goal_avg_steps", "goal_avg_duration_sec"]


def visit_measures(visits: DataFrame, keys: list) -> DataFrame:
    """Grouping keys plus each visit's parsed measures, computed once per row.

    ``_n`` is the depth (listed hits), ``_g`` the goal list length and ``_d``
    the parsed duration; the aggregates below read these columns instead of
    re-parsing the JSON text for every aggregate.
    """
    return visits.select(
        *keys, "is_new_user", id_list_length("watch_ids").alias("_n"),
        id_list_length("goal_ids").alias("_g"), parse_duration("duration_sec").alias("_d"))


def visit_measure_aggs() -> list[Column]:
    """Aggregates over ``visit_measures`` rows shared by the site, daily and per-counter views.

    Every row counts (repeats included).  Bounces are visits listing exactly
    one hit; duration is summed with NULL as 0 and divided by all visits.
    """
    return [
        F.count(F.lit(1)).alias("total_visits"),
        F.coalesce(F.sum("is_new_user"), F.lit(0)).cast("long").alias("new_users"),
        F.count_if(F.col("_n") == 1).alias("visits_depth_1"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("_duration_sum"),
    ]


def finish_visit_measures(agg: DataFrame) -> DataFrame:
    keep = [c for c in agg.columns if c != "_duration_sum"]
    return agg.select(
        *keep,
        (F.col("total_visits") - F.col("visits_depth_1")).alias("visits_depth_2plus"),
        ratio(F.col("_duration_sum"), F.col("total_visits")).alias("session_duration_sec"))


def visit_totals(visits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Visits, new users, depth-1 and depth-2+ visits and mean duration per version.

    ``by`` adds grouping columns (for example ``counter_id``).  Partial
    aggregation makes the shuffle one row per group per task.
    """
    keys = ["version"] + list(by or [])
    agg = visit_measures(visits, keys).groupBy(*keys).agg(*visit_measure_aggs())
    return finish_visit_measures(agg).select(
        *keys, "total_visits", "new_users", "visits_depth_1", "visits_depth_2plus",
        "session_duration_sec")


def hit_totals(hits: DataFrame) -> DataFrame:
    """Hit rows per version, repeats and rows with NULL columns included."""
    return hits.groupBy("version").agg(F.count(F.lit(1)).alias("total_hits"))


def unique_users(hits: DataFrame) -> DataFrame:
    """Exact distinct clients per version; a NULL client counts as one more user."""
    return hits.groupBy("version").agg(
        (F.count_distinct("client_id")
         + F.max(F.col("client_id").isNull().cast("long"))).alias("unique_users"))


def page_views_per_url(hits: DataFrame) -> DataFrame:
    """Page views (hits with a page-view id) per URL; NULL URL is its own group, no site filter."""
    return hits.groupBy("version", "url").agg(F.count("page_view_id").alias("total"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition under ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per partition key and a
    large version is never sorted in a single task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def hits_and_views_per_url(hits: DataFrame) -> DataFrame:
    """Hit rows (``page_hits``) and page views (``total``) per URL; written once, it serves several metrics."""
    return hits.groupBy("version", "url").agg(
        F.count(F.lit(1)).alias("page_hits"), F.count("page_view_id").alias("total"))


def most_viewed(views: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the most page views per version, from one row per URL."""
    ranked = rank_within(views, ["version"], [F.desc("total"), F.asc_nulls_last("url")], k)
    return ranked.select("version", F.col("rank").cast("int"), "url", "total")


def top_pages(hits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed URLs per version; ties by URL ascending, NULL URL last."""
    return most_viewed(page_views_per_url(hits), k)


def _views_of(top: DataFrame) -> DataFrame:
    return top.groupBy("version").agg(F.sum("total").cast("long").alias("top_pages_count"))


def top_pages_count(hits: DataFrame, k: int = 3) -> DataFrame:
    """Sum of the page views of the ``k`` most viewed URLs per version."""
    return _views_of(top_pages(hits, k))


def most_frequent(visits: DataFrame, url_col: str, out_col: str) -> DataFrame:
    """Most frequent value of an entry/exit URL column per version, NULL as 'unknown'.

    Ties go to the smallest URL in byte order.  The pick is a ``min`` over
    ``(-count, url)`` structs, a partial aggregate, so no per-version sort.
    """
    counts = (visits.groupBy("version", url_or_unknown(url_col).alias("_url"))
              .agg(F.count(F.lit(1)).alias("_n")))
    best = counts.groupBy("version").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_url").alias("url"))).alias("_b"))
    return best.select("version", F.col("_b.url").alias(out_col),
                       (-F.col("_b.neg")).alias("visits"))


def top_landing_page(visits: DataFrame) -> DataFrame:
    """Most frequent entry page per version; 'unknown' (no entry URL) can win."""
    return most_frequent(visits, "start_url", "top_landing_page")


def top_exit_page(visits: DataFrame) -> DataFrame:
    """Most frequent exit page per version."""
    return most_frequent(visits, "end_url", "top_exit_page")


def goal_total_aggs() -> list[Column]:
    """Goal occurrences and weighted sums for the mean depth and duration of their visits.

    Over ``visit_measures`` rows.  A visit with ``g`` goal list elements
    contributes ``g`` occurrences, so the means over occurrences are means
    weighted by ``g``: one pass over the visits, no explode.
    """
    g = F.coalesce(F.col("_g"), F.lit(0)).cast("long")
    n, d = F.col("_n").cast("double"), F.col("_d")
    return [
        F.sum(g).alias("_goal_n"),
        F.sum(F.when(n.isNotNull(), g * n)).alias("_steps"),
        F.sum(F.when(n.isNotNull(), g)).alias("_steps_n"),
        F.sum(F.when(d.isNotNull(), g * d)).alias("_dur"),
        F.sum(F.when(d.isNotNull(), g)).alias("_dur_n"),
    ]


def finish_goal_totals(agg: DataFrame) -> DataFrame:
    inner = {"_goal_n", "_steps", "_steps_n", "_dur", "_dur_n"}
    return agg.select(
        *[c for c in agg.columns if c not in inner],
        F.coalesce(F.col("_goal_n"), F.lit(0)).cast("long").alias("goal_visits_total"),
        F.try_divide(F.col("_steps"), F.col("_steps_n").cast("double")).alias("goal_avg_steps"),
        F.try_divide(F.col("_dur"), F.col("_dur_n").cast("double")).alias("goal_avg_duration_sec"))


def goal_totals(visits: DataFrame) -> DataFrame:
    """Goal occurrences and the mean depth and duration of their visits, per version.

    Every version of the visits gets a row; a version without goals has 0 and
    NULL means.
    """
    measured = visit_measures(visits, ["version"])
    agg = finish_goal_totals(measured.groupBy("version").agg(*goal_total_aggs()))
    return agg.select("version", *GOAL_TOTAL_COLUMNS)


def visit_counts(visits: DataFrame) -> DataFrame:
    """Visit and goal measures of each version (kind ``all``), entry page (``entry``) and exit page (``exit``).

    Grouping sets give all three from one scan; written once, the table serves
    every visit metric of a site.
    """
    sets = [["version"], ["version", "start_url"], ["version", "end_url"]]
    kind = (F.when(F.grouping("start_url") == 0, "entry").when(F.grouping("end_url") == 0, "exit").otherwise("all"))
    counted = (visit_measures(visits, ["version", "start_url", "end_url"])
               .groupingSets([[F.col(c) for c in group] for group in sets], "version", "start_url", "end_url")
               .agg(kind.alias("kind"), *visit_measure_aggs(), *goal_total_aggs()))
    return counted.withColumn("url", F.coalesce("start_url", "end_url")).drop("start_url", "end_url")


def entry_exit_leaders(visits: DataFrame) -> DataFrame:
    """Most frequent entry page and exit page per version, from one aggregation.

    Each visit yields an entry row and an exit row; counting (version, kind,
    url) once serves both picks.
    """
    ends = visits.select("version", F.inline(F.array(
        F.struct(F.lit("entry").alias("kind"), url_or_unknown("start_url").alias("url")),
        F.struct(F.lit("exit").alias("kind"), url_or_unknown("end_url").alias("url")))))
    return _leaders(ends.groupBy("version", "kind", "url").agg(F.count(F.lit(1)).alias("_n")))


def _leaders(counts: DataFrame) -> DataFrame:
    """The pages with the greatest ``_n`` of each kind and version, side by side."""
    pick = F.struct((-F.col("_n")).alias("neg"), F.col("url").alias("url"))
    best = counts.groupBy("version").agg(
        F.min(F.when(F.col("kind") == "entry", pick)).alias("_in"),
        F.min(F.when(F.col("kind") == "exit", pick)).alias("_out"))
    return best.select("version", F.col("_in.url").alias("top_landing_page"),
                       F.col("_out.url").alias("top_exit_page"))


def site_metrics(visits: DataFrame, hits: DataFrame, with_goals: bool = False,
                 top_k: int = 3, url_counts: DataFrame | None = None,
                 counted_visits: DataFrame | None = None) -> DataFrame:
    """The wide site metrics row of each version present in the visits.

    With ``url_counts``, the stored result of ``hits_and_views_per_url``, only
    the distinct users are still counted from the hits themselves; with
    ``counted_visits``, that of ``visit_counts``, the visits are not read again.

    Visit totals (and goal totals) come from one aggregation over measures
    parsed once per visit, entry and exit leaders from another; hit totals,
    top pages and distinct users each from a narrow scan of the hits.  Each part holds one row per
    version; a union and one grouping by version put them side by side, with
    no joins.  Versions without visits drop out.  Ratios are 0 when their
    divisor is 0.
    """
    aggs = visit_measure_aggs() + (goal_total_aggs() if with_goals else [])
    if counted_visits is None:
        base = visit_measures(visits, ["version"]).groupBy("version").agg(*aggs)
        leaders = entry_exit_leaders(visits)
    else:
        base = counted_visits.where("kind = 'all'").drop("kind", "url")
        leaders = _leaders(counted_visits.select("version", "kind", url_or_unknown("url").alias("url"), F.col("total_visits").alias("_n")))
    base = finish_visit_measures(base)
    if with_goals:
        base = finish_goal_totals(base)
    if url_counts is None:
        of_pages = [hit_totals(hits), top_pages_count(hits, top_k)]
    else:
        of_pages = [url_counts.groupBy("version").agg(F.sum("page_hits").alias("total_hits")),
                    _views_of(most_viewed(url_counts, top_k))]
    parts = [base.select("*", F.lit(True).alias("_has_visits")), *of_pages,
             unique_users(hits), leaders]
    wide = combine_by_key(parts, "version").where(F.col("_has_visits"))
    th = F.coalesce(F.col("total_hits"), F.lit(0)).cast("long")
    uu = F.coalesce(F.col("unique_users"), F.lit(0)).cast("long")
    tv, d1, d2 = F.col("total_visits"), F.col("visits_depth_1"), F.col("visits_depth_2plus")
    derived = {
        "total_hits": th, "unique_users": uu,
        "top_pages_count": F.coalesce(F.col("top_pages_count"), F.lit(0)).cast("long"),
        "new_user_rate": ratio(F.col("new_users"), tv, 100.0),
        "bounce_rate": ratio(d1, tv, 100.0),
        "pages_per_visit": ratio(th, tv),
        "user_engagement": ratio(d2, tv, 100.0),
        "deep_visits_rate": ratio(d2, tv, 100.0),
        "hits_per_user": ratio(th, uu),
        "visits_per_user": ratio(tv, uu),
        "avg_pages": ratio(th, tv),
    }
    cols = SITE_METRIC_COLUMNS + (GOAL_TOTAL_COLUMNS if with_goals else [])
    return wide.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in cols])


def key_metrics(site: DataFrame, base: str = "v1", cand: str = "v2",
                names: list[str] | None = None) -> DataFrame:
    """Ten key metrics as rows, with the baseline and candidate values as double columns.

    One global aggregate picks each metric's value per version from the
    wide rows; the fixed list of names then becomes the rows, so all ten are
    present and a version absent from ``site`` gives 0 for all its metrics.
    """
    names = names or KEY_METRICS
    is_a, is_b = F.col("version") == base, F.col("version") == cand
    picked = site.agg(
        *[F.max(F.when(is_a, F.col(m).cast("double"))).alias(f"_a_{m}") for m in names],
        *[F.max(F.when(is_b, F.col(m).cast("double"))).alias(f"_b_{m}") for m in names])
    rows = F.array(*[F.struct(F.lit(m).alias("metric"),
                              F.coalesce(F.col(f"_a_{m}"), F.lit(0.0)).alias(base),
                              F.coalesce(F.col(f"_b_{m}"), F.lit(0.0)).alias(cand))
                     for m in names])
    return picked.select(F.inline(rows))
