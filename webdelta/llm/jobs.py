"""The package's operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns the full
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.llm import (
    benchmark_overlap, collocations, host_rules, html_text, license_scan, personal_data, quality_rules, repeated_passages,
    simhash, source_mix, toxicity, web_archive,
)
from webdelta.llm.storage import written
from webdelta.session import scratch_path
from webdelta.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ids."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    score = toxicity.toxicity_scorer(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item or a long part of one, edited in up to a tenth of its characters."""
    return benchmark_overlap.benchmark_matches(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def judge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether its host's record lets it stay."""
    docs = _table(spark, data_dir, "documents")
    counted = written(docs.select("doc_id", "source", host_rules.count_text("text").alias("_counts")), "quality-counts")
    judged = host_rules.judge(counted)
    return judged.select("doc_id", *[f"_counts.{name}" for name in host_rules.COUNTS[:-1]],
                         "_verdict.base_failed", "_verdict.kept", "source", "_verdict.failure_rate")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.license_matches(_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.train_secret_classifier(docs))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != personal_data.SECRET)
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, how often and in what order, so that sources meet their target weights."""
    docs = _table(spark, data_dir, "documents")
    plan = source_mix.mixing_plan(docs)
    return source_mix.mix_sources(docs.select("doc_id", "source"), plan)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every web page to archives, then look all of them up by URL and read them back."""
    pages = _table(spark, data_dir, "pages")
    folder = scratch_path(spark, "archive")
    index = web_archive.build_index(web_archive.write_archive(pages, folder))
    captures = web_archive.find_captures(index, pages.select(web_archive.url_key(F.col("url")).alias("key")))
    return web_archive.read_records(captures, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier place already has."""
    docs = _table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs).drop("kept_text")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word sequences of each language that occur together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    ensemble = quality_rules.learn(docs, _table(spark, data_dir, "labels").where(~held_out))
    return (quality_rules.score_texts(docs, ensemble)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= quality_rules.THRESHOLD).cast("int").alias("predicted")))
