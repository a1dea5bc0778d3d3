"""The whole chain in one job: metric tables, version comparison, reports and grades.

Run from the command line::

    python -m webdelta.plans.site_comparison --data-dir DIR --out-dir OUT \\
        --baseline v1 --candidate v2 --pattern '^https?://(www[.])?shop[.]example' \\
        --threshold 20 --top-n 200

Writes under OUT: ``url_counts`` (hits and page views of every URL) and
``visit_counts`` (visits per version, entry and exit page), from which the other tables follow, ``full_metrics`` (with goal totals), ``advanced_metrics``,
``url_metrics`` and ``goal_stats`` (partitioned by version),
``goal_stats_common_<baseline>_<candidate>``, ``metrics_report`` and
``goals_report`` (JSON documents) and ``site_comparison`` (the graded rows).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.functions.change import abs_change_pct, severity
from webdelta.operators import compare, goals, reports, site, urls
from webdelta.plans.settings import JobSettings, settings_for
from webdelta.session import build_session, join_path, output_dir
from webdelta.sources.sinks import write_and_read, write_document
from webdelta.sources.tables import read_table, require_columns

GRADED_COLUMNS = ["metric", "v1_value", "v2_value", "change_percent", "is_significant",
                  "abs_change", "severity"]


def run_site_comparison(spark: SparkSession, data_dir: str, out_dir: str,
                        settings: JobSettings) -> DataFrame:
    """Build every metric table and report of a two-version comparison; return graded site metrics."""
    s = settings
    visits = read_table(spark, data_dir, "visit_log")
    hits = read_table(spark, data_dir, "hit_log")
    catalog = read_table(spark, data_dir, "goal_catalog")
    units = read_table(spark, data_dir, "metric_units")

    url_counts = write_and_read(spark, site.hits_and_views_per_url(hits), join_path(out_dir, "url_counts"))
    visit_counts = write_and_read(spark, site.visit_counts(visits), join_path(out_dir, "visit_counts"))
    wide = write_and_read(spark, site.site_metrics(visits, hits, with_goals=True, top_k=s.top_pages_count_k,
                                                   url_counts=url_counts, counted_visits=visit_counts),
                          join_path(out_dir, "full_metrics"))
    write_and_read(spark, site.key_metrics(wide, s.base, s.cand),
                   join_path(out_dir, "advanced_metrics"))
    write_and_read(spark, urls.top_urls(urls.url_metrics_all(visit_counts, url_counts, s.site_pattern, counted=True), s.top_n),
                   join_path(out_dir, "url_metrics"), partition_by=["version"])
    stats = write_and_read(spark, goals.goal_stats(visits), join_path(out_dir, "goal_stats"),
                           partition_by=["version"])
    write_and_read(spark, goals.common_goal_stats(stats, s.base, s.cand),
                   join_path(out_dir, f"goal_stats_common_{s.base}_{s.cand}"))

    site_cmp = compare.compare_site_metrics(wide, s.base, s.cand, s.threshold)
    metrics_items = reports.metrics_report(compare.significant_only(site_cmp), units)
    write_document(reports.analysis_document(metrics_items), "document",
                   join_path(out_dir, "metrics_report"))

    require_columns(stats, ["goal_id", "avg_steps", "avg_duration_sec", "version"], "goal_stats")
    goal_cmp = compare.compare_goal_stats(stats, s.base, s.cand, s.threshold)
    labels = goals.catalog_labels(catalog)
    goal_items = reports.goals_report(goal_cmp, labels, units)
    write_document(reports.analysis_document(goal_items), "document",
                   join_path(out_dir, "goals_report"))

    size = abs_change_pct(F.col("v1_value"), F.col("v2_value"))
    graded = site_cmp.select("metric", "v1_value", "v2_value", "change_percent",
                             "is_significant", size.alias("abs_change"),
                             severity(size).alias("severity"))
    return write_and_read(spark, graded, join_path(out_dir, "site_comparison"))


def run_site_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole comparison chain with the session's settings and output folder."""
    return run_site_comparison(spark, data_dir, output_dir(spark), settings_for(spark))


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="webdelta.plans.site_comparison", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--data-dir", required=True, help="folder with visit_log, hit_log, goal_catalog, metric_units")
    p.add_argument("--out-dir", required=True, help="folder for the written tables and reports")
    p.add_argument("--baseline", required=True, help="baseline version label")
    p.add_argument("--candidate", required=True, help="candidate version label")
    p.add_argument("--pattern", required=True, help="regex matching the site's URLs at their start")
    p.add_argument("--threshold", required=True, type=float, help="significance threshold, percent")
    p.add_argument("--top-n", required=True, type=int, help="URLs kept per version")
    p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("webdelta-site-comparison", master=args.master)
    settings = JobSettings(base=args.baseline, cand=args.candidate, threshold=args.threshold,
                           top_n=args.top_n, site_pattern=args.pattern)
    graded = run_site_comparison(spark, args.data_dir, args.out_dir, settings)
    for row in graded.orderBy("metric").collect():
        print(f"{row.metric:28s} {row.v1_value!s:>22s} {row.v2_value!s:>22s} "
              f"{row.change_percent!s:>22s} {row.severity}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
