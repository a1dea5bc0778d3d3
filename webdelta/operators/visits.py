"""Visit and hit preparation: depth, cleaning, goal lists, de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdelta.functions.parsing import (
    id_list_length, is_bounce, parse_duration, parse_id_list, url_or_unknown,
)


def visit_depth(visits: DataFrame) -> DataFrame:
    """Each visit row with its depth (number of listed hits) and bounce flag.

    Depth counts every element of the watch list, valid id or not; it is NULL
    when the text is not a complete JSON array.  Only depth 1 is a bounce.
    """
    n = id_list_length("watch_ids")
    return visits.select(
        "version", "visit_id", n.alias("hits_count"), is_bounce(n).alias("is_bounce"))


def has_unparsed_list() -> Column:
    """True for raw visits with an id list text that does not parse."""
    bad = [F.col(c).isNotNull() & parse_id_list(c).isNull() for c in ("watch_ids", "goal_ids")]
    return bad[0] | bad[1]


def clean_visits(visits: DataFrame) -> DataFrame:
    """Typed visits: parsed id lists and duration, entry/exit pages labelled, a list check.

    ``lists_ok`` is false when a list text is present but does not parse; such
    rows are kept here and also routed to a quarantine table by the ingest job.
    """
    watch = parse_id_list("watch_ids")
    goals = parse_id_list("goal_ids")
    staged = visits.select(
        "*", watch.alias("_watch"), goals.alias("_goals"))
    lists_ok = ~((F.col("watch_ids").isNotNull() & F.col("_watch").isNull())
                 | (F.col("goal_ids").isNotNull() & F.col("_goals").isNull()))
    n = F.size("_watch")
    hits_count = F.when(F.col("_watch").isNotNull(), n)
    return staged.select(
        "version", "visit_id", "counter_id", "client_id",
        F.col("_watch").alias("watch_ids"),
        hits_count.alias("hits_count"),
        is_bounce(hits_count).alias("is_bounce"),
        F.col("is_new_user").cast("int").alias("is_new_user"),
        "visit_date", "start_ts", "start_ts_utc",
        parse_duration("duration_sec").alias("duration_sec"),
        url_or_unknown("start_url").alias("start_url"),
        url_or_unknown("end_url").alias("end_url"),
        F.col("_goals").alias("goal_ids"),
        lists_ok.alias("lists_ok"),
        "loaded_at",
    )


def clean_hits(hits: DataFrame) -> DataFrame:
    """Hits with their values unchanged plus ``is_page_view`` (a page-view id is present)."""
    return hits.select(
        "version", "watch_id", "page_view_id", "url", "hit_ts", "client_id",
        F.col("page_view_id").isNotNull().alias("is_page_view"), "loaded_at")


def converting_visits(visits: DataFrame) -> DataFrame:
    """Visits whose goal list parses to at least one element (invalid elements count)."""
    goals = parse_id_list("goal_ids")
    return (visits
            .select("version", "visit_id", goals.alias("goal_ids"),
                    id_list_length("watch_ids").alias("hits_count"))
            .where(F.size("goal_ids") > 0)
            .select("version", "visit_id", "goal_ids",
                    F.size("goal_ids").alias("goals_count"), "hits_count"))


def goal_occurrences(visits: DataFrame, with_visit_measures: bool = False) -> DataFrame:
    """One row per element of each visit's goal list; repeats in a visit give repeated rows.

    ``position`` is 1-based; ``goal_id`` is NULL for an invalid element.  With
    ``with_visit_measures`` the visit's ``hits_count`` and parsed duration are
    carried along for goal statistics.
    """
    cols = ["version", "visit_id",
            F.posexplode(parse_id_list("goal_ids")).alias("pos", "goal_id")]
    if with_visit_measures:
        cols += [id_list_length("watch_ids").alias("hits_count"),
                 parse_duration("duration_sec").alias("duration_sec")]
    occ = visits.select(*cols)
    keep = ["version", "visit_id", (F.col("pos") + 1).cast("int").alias("position"), "goal_id"]
    if with_visit_measures:
        keep += ["hits_count", "duration_sec"]
    return occ.select(*keep)


def latest_state(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    ``max_by`` over a struct of all columns is a partial aggregate, so the
    reduction starts before the shuffle and a visit exported many times never
    needs its rows gathered in one place.  Rows tied on the key and order
    value are copies, so the choice among them does not matter.
    """
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (rows.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
            .select(*rows.columns))


def latest_visits(visits: DataFrame) -> DataFrame:
    """The latest exported state of each visit."""
    return latest_state(visits, ["version", "visit_id"], "loaded_at")


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """Each hit once; repeated deliveries are equal in all columns, so plain hash aggregation removes them."""
    return hits.distinct()
