"""Report jobs: factual reports, saved-response checks, grades, insights and page verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.operators import compare, goals, insights, reports
from webdelta.plans.compare_jobs import goal_comparison, site_comparison
from webdelta.plans.settings import settings_for
from webdelta.session import join_path, output_dir
from webdelta.sources.schemas import PAGE_MEASURES
from webdelta.sources.sinks import read_document_files, write_and_read, write_document, write_table
from webdelta.sources.tables import read_table

REPORT_FILES_CONF = "spark.webdelta.reportFiles"
VALIDATION_COLUMNS = ["report_id", "kind", "is_valid", "has_analysis", "n_items"]


def metrics_report_rows(spark: SparkSession, data_dir: str, with_goals: bool = False) -> DataFrame:
    units = read_table(spark, data_dir, "metric_units")
    return reports.metrics_report(compare.significant_only(site_comparison(spark, data_dir, with_goals)),
                                  units)


def write_report(spark: SparkSession, items: DataFrame, name: str,
                 out_dir: str | None = None) -> None:
    """Write ``{"analysis": [...]}`` holding ``items`` as a UTF-8 JSON document."""
    write_document(reports.analysis_document(items), "document",
                   join_path(out_dir or output_dir(spark), name))


def metrics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significantly changed site metrics with units; also written as a JSON report."""
    rows = metrics_report_rows(spark, data_dir)
    written = write_and_read(spark, rows, join_path(output_dir(spark), "metrics_report_rows"))
    write_report(spark, written, "metrics_report")
    return written


def goals_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cmp = goal_comparison(spark, data_dir)
    labels = goals.catalog_labels(read_table(spark, data_dir, "goal_catalog"))
    return reports.goals_report(cmp, labels, read_table(spark, data_dir, "metric_units"))


def goals_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals with a significant change, labels and both metrics; also written as a JSON report."""
    rows = goals_report_rows(spark, data_dir)
    written = write_and_read(spark, rows, join_path(output_dir(spark), "goals_report_rows"))
    write_report(spark, written, "goals_report")
    return written


def validate_report_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check saved responses; keep valid bodies per report and quarantine the rest."""
    checked = reports.validate_responses(read_table(spark, data_dir, "report_log"))
    out = output_dir(spark)
    written = write_and_read(spark, checked, join_path(out, "report_checks"))
    write_and_read(spark, written.where("is_valid").select("report_id", "kind", "body"),
                   join_path(out, "valid_reports"))
    write_and_read(spark, written.where(~F.col("is_valid")).select("report_id", "kind", "body"),
                   join_path(out, "report_quarantine"))
    return written.select(*VALIDATION_COLUMNS)


def _report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = reports.validate_responses(read_table(spark, data_dir, "report_log"))
    return reports.report_items(checked, "metrics")


def report_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of saved metric reports as typed rows."""
    return _report_items(spark, data_dir)


def grade_metrics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard grade of every saved metric report item."""
    return reports.grade_items(_report_items(spark, data_dir))


def grade_report_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every metric in saved report documents.

    ``spark.webdelta.reportFiles`` names their folder: one document per file,
    pretty-printed or not, in sub-folders named ``report_id=<id>``.
    """
    folder_id = F.regexp_extract("_metadata.file_path", "/report_id=([0-9]+)/", 1)
    documents = spark.read.schema("value string").text(spark.conf.get(REPORT_FILES_CONF), wholetext=True, recursiveFileLookup=True).select(
        folder_id.try_cast("bigint").alias("report_id"), F.col("value").alias("body"))
    graded = reports.grade_items(reports.document_items(documents), "metric_no", "goal_id")
    return graded.select("report_id", "item_no", "metric_no", "goal_id", "metric", "label", "version_a", "version_b",
                         "abs_change", "sign", "severity")


def import_report_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metric items of saved report documents, and name every file that is broken.

    ``spark.webdelta.reportFiles`` names the folder.  Items of good files go to
    the table ``report_file_items``; name and text of all others to
    ``report_file_quarantine``.
    """
    out = output_dir(spark)
    files = read_document_files(spark, spark.conf.get(REPORT_FILES_CONF))
    found = files.withColumn("report_id", F.col("file_name")).withColumn("kind", F.lit("file"))
    checked = reports.validate_responses(found).join(files.select(F.col("file_name").alias("report_id"), "raw"), "report_id")
    status = (F.when(~F.col("is_valid"), "broken").when(F.col("has_analysis"), "loaded").otherwise("no_analysis"))
    checked = write_and_read(spark, checked.withColumn("status", status), join_path(out, "report_file_checks"))
    items = reports.document_items(checked.where("status = 'loaded'")).withColumnRenamed("report_id", "file_name")
    items = write_and_read(spark, items, join_path(out, "report_file_items"))
    write_table(checked.where("status <> 'loaded'").select(F.col("report_id").alias("file_name"), "status", F.col("raw").alias("text")),
                join_path(out, "report_file_quarantine"))
    counts = items.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return (checked.select(F.col("report_id").alias("file_name"), "status").join(counts, "file_name", "left")
            .select("file_name", "status", F.coalesce("n", F.lit(0)).cast("int").alias("items")))


def goal_report_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the values in saved goal reports differ from those computed now."""
    s = settings_for(spark)
    stats = goals.goal_stats(read_table(spark, data_dir, "visit_log"))
    return reports.goal_report_drift(read_table(spark, data_dir, "report_log"), stats, s.base, s.cand)


def report_summary_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows of every saved metric report item: label, values with unit, signed change, grade."""
    return reports.summary_table(reports.grade_items(_report_items(spark, data_dir), "unit"))


def report_severity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, serious and critical changes per saved metric report."""
    return reports.severity_summary(reports.grade_items(_report_items(spark, data_dir)))


def metric_insight_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prose insight and proposed fix for each significantly changed site metric."""
    return insights.metric_insights(metrics_report_rows(spark, data_dir))


def goal_insight_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prose insight and proposed fix for each goal metric of significantly changed goals."""
    return insights.goal_insights(goals_report_rows(spark, data_dir))


def page_report_conclusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which version wins on the per-page comparison, and why."""
    s = settings_for(spark)
    pages = read_table(spark, data_dir, "page_stats")
    cmp = compare.compare_page_stats(pages, [m for m, _ in PAGE_MEASURES], s.base, s.cand,
                                     s.threshold)
    return insights.page_verdict(cmp, s.base, s.cand)
