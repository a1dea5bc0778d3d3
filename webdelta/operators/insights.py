"""Prose insights, proposed fixes and a per-page verdict, written from the comparison tables.

The text is assembled with column expressions from the compared values, the
grade and small rule tables below, so it is reproducible and runs on the
executors with the rest of the plan.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdelta.functions.change import abs_change_pct, severity
from webdelta.functions.text import metric_label

# Site and goal metrics where a fall is the good direction.
LOWER_IS_BETTER = {"bounce_rate", "visits_depth_1", "goal_avg_steps", "avg_steps"}

# Page measures where a fall is the good direction; all others are better higher.
PAGE_LOWER_IS_BETTER = {
    "bounce_rate", "exit_rate", "back_button_clicks", "form_abandoned", "field_errors",
    "time_to_first_click", "time_to_complete_form", "search_usage_pct",
}

# Proposed fix when a metric moves the wrong way, by metric family.
FIX_BY_METRIC = {
    "bounce_rate": "Review the entry pages that gained single-page visits: load time, above-the-fold content and the match between ads and landing copy.",
    "visits_depth_1": "Review the entry pages that gained single-page visits: load time, above-the-fold content and the match between ads and landing copy.",
    "user_engagement": "Strengthen links from entry pages to catalogue and product pages and check that navigation works on mobile.",
    "deep_visits_rate": "Strengthen links from entry pages to catalogue and product pages and check that navigation works on mobile.",
    "visits_depth_2plus": "Strengthen links from entry pages to catalogue and product pages and check that navigation works on mobile.",
    "pages_per_visit": "Add related-product and next-step blocks and check internal search results.",
    "avg_pages": "Add related-product and next-step blocks and check internal search results.",
    "hits_per_user": "Add related-product and next-step blocks and check internal search results.",
    "session_duration_sec": "Check that key pages load fully and that content answers the visitor's question early.",
    "new_users": "Compare acquisition channels between versions and check tracking on new landing pages.",
    "new_user_rate": "Compare acquisition channels between versions and check tracking on new landing pages.",
    "total_visits": "Compare acquisition channels between versions and check tracking on new landing pages.",
    "unique_users": "Compare acquisition channels between versions and check tracking on new landing pages.",
    "total_hits": "Confirm the counter code is present on every page template of the new version.",
    "top_pages_count": "Check whether traffic concentrated on fewer pages because others became harder to reach.",
    "goal_visits_total": "Walk the goal funnels step by step in the new version and fix broken or hidden steps.",
    "goal_avg_steps": "Shorten the path to the goal: fewer steps, clearer calls to action.",
    "avg_steps": "Shorten the path to the goal: fewer steps, clearer calls to action.",
    "goal_avg_duration_sec": "Remove friction on goal pages: form length, validation errors, slow steps.",
    "avg_duration_sec": "Remove friction on goal pages: form length, validation errors, slow steps.",
}
KEEP_DOING = "Keep the change and watch the metric in the next release."


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])[key]


def _direction(metric: Column, a: Column, b: Column, lower_is_better: set) -> Column:
    """'improvement', 'regression' or 'no change' given the metric's good direction."""
    lower = metric.isin(*sorted(lower_is_better))
    up = b > a
    return (F.when(a.isNull() | b.isNull() | (a == b), F.lit("no change"))
            .when(up != lower, F.lit("improvement")).otherwise(F.lit("regression")))


def metric_insights(report: DataFrame) -> DataFrame:
    """Insight and fix text for each significantly changed metric of a metrics report.

    ``report`` has ``metric, unit, version_a, version_b, relative_change``.
    """
    m, a, b, chg = F.col("metric"), F.col("version_a"), F.col("version_b"), F.col("relative_change")
    unit = F.coalesce(F.col("unit"), F.lit(""))
    grade = severity(abs_change_pct(a, b))
    direction = _direction(m, a, b, LOWER_IS_BETTER)
    insight = F.format_string(
        "%s %s from %.2f %s to %.2f %s (%+.1f%%): a %s %s.",
        metric_label(m), F.when(b > a, F.lit("rose")).otherwise(F.lit("fell")),
        a, unit, b, unit, chg, F.coalesce(grade, F.lit("ungraded")), direction)
    fix = F.when(direction == "regression",
                 F.coalesce(_lookup(FIX_BY_METRIC, m),
                            F.lit("Investigate which pages drive the change and compare them between versions.")))
    return report.select("metric", "unit", "version_a", "version_b", "relative_change",
                         grade.alias("severity"), direction.alias("direction"),
                         insight.alias("insight"),
                         F.coalesce(fix, F.lit(KEEP_DOING)).alias("solution"))


def goal_insights(goal_report: DataFrame) -> DataFrame:
    """Insight and fix text per goal and metric of a goals report (significant goals only)."""
    items = goal_report.select("goal_id", "goal_name", F.explode("metrics").alias("m"))
    m = F.col("m.metric")
    a, b, chg = F.col("m.version_a"), F.col("m.version_b"), F.col("m.relative_change")
    direction = _direction(m, a, b, LOWER_IS_BETTER)
    name = F.coalesce(F.trim(F.col("goal_name")), F.concat(F.lit("goal "), F.col("goal_id").cast("string")))
    moved = F.format_string(
        "For %s, %s %s from %.2f to %.2f (%s): a %s.",
        name, metric_label(m), F.when(b > a, F.lit("rose")).otherwise(F.lit("fell")), a, b,
        F.when(chg.isNull(), F.lit("change unknown")).otherwise(F.format_string("%+.1f%%", chg)),
        direction)
    insight = (F.when(a.isNull() | b.isNull(), F.format_string(
                   "For %s, %s is missing in one version and cannot be compared.", name, metric_label(m)))
               .when(a == b, F.format_string("For %s, %s stayed at %.2f.", name, metric_label(m), a))
               .otherwise(moved))
    fix = F.when(direction == "regression", _lookup(FIX_BY_METRIC, m))
    return items.select("goal_id", "goal_name", m.alias("metric"), a.alias("version_a"),
                        b.alias("version_b"), chg.alias("relative_change"),
                        direction.alias("direction"), insight.alias("insight"),
                        F.coalesce(fix, F.lit(KEEP_DOING)).alias("solution"))


def page_verdict(page_cmp: DataFrame, base: str = "v1", cand: str = "v2") -> DataFrame:
    """Which version wins the per-page comparison, with counts and a reason.

    Each significant page measure counts as an improvement or a regression
    of the candidate, by the measure's good direction.  The candidate wins
    with more improvements than regressions, the baseline with fewer.
    """
    sig = page_cmp.where("is_significant")
    direction = _direction(F.col("metric"), F.col("v1_value"), F.col("v2_value"),
                           PAGE_LOWER_IS_BETTER)
    per_metric = (sig.select("metric", direction.alias("d"))
                  .groupBy("metric")
                  .agg(F.count_if(F.col("d") == "improvement").alias("up"),
                       F.count_if(F.col("d") == "regression").alias("down")))
    agg = per_metric.agg(
        F.coalesce(F.sum("up"), F.lit(0)).cast("long").alias("improvements"),
        F.coalesce(F.sum("down"), F.lit(0)).cast("long").alias("regressions"),
        F.min(F.struct((-F.col("up")).alias("n"), F.col("metric"))).alias("_best"),
        F.min(F.struct((-F.col("down")).alias("n"), F.col("metric"))).alias("_worst"))
    up, down = F.col("improvements"), F.col("regressions")
    winner = (F.when(up > down, F.lit(cand)).when(up < down, F.lit(base))
              .otherwise(F.lit("tie")))
    reason = F.format_string(
        "%s has %d significant page-measure improvements and %d regressions against %s; "
        "most improved measure: %s; most regressed measure: %s.",
        F.lit(cand), up, down, F.lit(base),
        F.when(F.col("_best.n") < 0, F.col("_best.metric")).otherwise(F.lit("none")),
        F.when(F.col("_worst.n") < 0, F.col("_worst.metric")).otherwise(F.lit("none")))
    return agg.select(winner.alias("winning_version"), "improvements", "regressions",
                      reason.alias("reason"))
