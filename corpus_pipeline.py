"""From raw documents to a training mix, in five stages.

``run`` applies the stages in order to the ``documents`` table of a data
folder.  Each stage gets all documents its predecessor kept; its result is
written as Parquet and read back, so a failure repeats one stage at most.
All columns of the documents are kept, whatever their names; the last stage
adds the epoch and position of each document in the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.llm import benchmark_overlap, host_rules, personal_data, simhash, source_mix
from webdelta.llm.storage import written
from webdelta.sources.tables import table_path


# Shorter benchmark items ("yes", "in 1984") occur in clean texts by chance. At some two bits of information a
# character, 25 characters do so once in about 10**15 places.
LEAST_ITEM_CHARS = 25


def _row(docs: DataFrame) -> Column:
    """All columns as one struct, so that helper columns beside it meet none of the same name."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")


def _columns(row_of: DataFrame, **changed: Column) -> list[Column]:
    """The columns packed in ``row``, with those in ``changed`` replaced."""
    return [changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in row_of.schema["row"].dataType.names]


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the stricter ones of distrusted hosts."""
    counted = written(docs.select(_row(docs), "source", host_rules.count_text("text").alias("_counts")), "counted-documents")
    kept = host_rules.judge(counted).where("_verdict.kept")
    return kept.select(*_columns(kept))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id stay."""
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"))
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also those without an id.

    Items under ``LEAST_ITEM_CHARS`` characters are no evidence of a leak.
    """
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark")).where(
        F.length(F.trim(F.regexp_replace("text", r"\s+", " "))) >= LEAST_ITEM_CHARS)
    keyed = written(docs.select(_row(docs), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    matches = benchmark_overlap.benchmark_matches(keyed.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    kept = keyed.join(matches.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti")
    return kept.select(*_columns(kept))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind in angle brackets; ``n_chars`` follows the new text."""
    classifier = personal_data.train_secret_classifier(docs.select("doc_id", "text"))
    found = personal_data.with_spans(docs.select(_row(docs), "text"), classifier, "spans")
    cleaned = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*_columns(cleaned, **changed))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each source at its target weight."""
    plan = source_mix.mixing_plan(docs.select("doc_id", "text", "source"))
    others = docs.drop("mix_epoch", "mix_position")
    mixed = source_mix.mix_sources(others.select(_row(others), "doc_id", "source"), plan)
    return mixed.select(*_columns(mixed), "mix_epoch", "mix_position")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
