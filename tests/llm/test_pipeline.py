"""The corpus pipeline over real and odd documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == columns + ["mix_epoch", "mix_position"]
    kept = mixed.select("doc_id").distinct().count()
    assert before / 2 < kept < before
    assert mixed.where("text rlike '[0-9]@mail[0-9]'").isEmpty()


def test_leaks_without_an_id_are_dropped(spark, tmp_path):
    item = "Which of these made-up rivers is the longest, and through how many towns does it flow?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"See: {item}"), (None, "clean"), (3, item), (4, "fine")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r["text"] for r in kept.collect()} == {"clean", "fine"}


def test_pipeline_takes_odd_documents(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_columns_of_any_name_and_short_items_do_no_harm(spark, tmp_path):
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(500)]  # made-up prose
    names = ["_verdict", "_plan", "_counts", "_row", "_place", "_spans", "row", "key", "spans", "rates", "mix_epoch", "component_id"]
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choice(words, 80)) + " yes the end", "ab"[i % 2], f"u{i}", *["kept"] * len(names)) for i in range(40)],
        "doc_id long, text string, source string, `meta.url` string, " + ", ".join(f"`{n}` string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "yes"), (2, " the ")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [c for c in docs.columns if c != "mix_epoch"] + ["mix_epoch", "mix_position"]
    rows = mixed.collect()
    assert len({r["doc_id"] for r in rows}) == 40
    assert all(r["meta.url"] == f"u{r['doc_id']}" and r["_plan"] == r["_place"] == r["row"] == r["_verdict"] == "kept" for r in rows)
