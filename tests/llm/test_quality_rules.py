"""The rule ensemble: held-out accuracy, columns equal to the numpy form, odd rows. All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from webdelta.llm import quality_rules as qr

SCHEMA = "doc_id long, text string, statistics string, counts string, row string, score string, `a.b` long"


def texts(spark, values):
    return spark.createDataFrame([(i, t, "s", "c", "r", "old", i) for i, t in enumerate(values)], SCHEMA)


@pytest.fixture(scope="module")
def trained(spark):
    rng = np.random.default_rng(1)
    vocabulary = np.array([f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)])
    good = [" ".join(rng.choice(vocabulary, n)) + "." for n in rng.integers(1, 900, 120)]
    noisy = [" ".join(w + "$#" for w in rng.choice(vocabulary, n)) for n in rng.integers(1, 900, 40)]
    dull = [" ".join(rng.choice(vocabulary[:4], n)) for n in rng.integers(40, 900, 40)]
    docs = texts(spark, good + noisy + dull)
    labels = docs.select("doc_id", (F.col("doc_id") < len(good)).cast("int").alias("quality"))
    return docs, labels, qr.learn(docs, labels.where("doc_id % 4 <> 0"))


def test_unseen_texts_are_told_apart(trained):
    docs, labels, ensemble = trained
    rows = qr.score_texts(docs, ensemble).join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    right = sum((r["score"] >= qr.THRESHOLD) == r["quality"] for r in rows)
    assert len(rows) == 50 and right >= 48


def test_column_equals_the_trained_form(trained):
    docs, _, ensemble = trained
    assert 0 < len(ensemble.rules) < 150
    scored = qr.with_statistics(docs).select("statistics.*", ensemble.column(F.col("statistics")).alias("got")).toPandas()
    assert np.allclose(scored["got"], ensemble.scores(scored[list(qr.STATISTICS)].to_numpy()))


def test_statistics_of_a_text(spark):
    text = "One one TWO!\n\n  \nthree 3 = 3.\x0bé é é\none"
    row = qr.with_statistics(texts(spark, [text])).select("statistics.*").first()
    n = 11
    assert row["log_words"] == pytest.approx(np.log1p(n)) and round(row["word_chars"] * n) == len("".join(text.split()))
    assert [round(row[name] * n) for name in ("symbols", "exclamations", "digits", "capitals", "sentence_ends", "repeated_neighbours")] \
        == [1, 1, 2, 4, 1, 2]
    assert row["variety"] == pytest.approx(np.log1p(8) / np.log1p(n)) and row["words_per_line"] == pytest.approx(n / 3)


def test_odd_rows(spark, trained):
    docs = texts(spark, [None, "", " \n\t", "a", "a", "word " * 300_000, "\U0001f600"])
    for ensemble in (trained[2], qr.train(np.zeros((0, 11)), np.zeros(0, int)), qr.train(np.ones((3, 11)), np.ones(3, int))):
        result = qr.score_texts(docs, ensemble)
        rows = result.collect()
        assert sorted(result.columns) == sorted(docs.columns) and len(rows) == 7
        assert all(0 <= r["score"] <= 1 for r in rows) and rows[0]["score"] == rows[1]["score"] and rows[3]["score"] == rows[4]["score"]
    assert qr.score_texts(docs.limit(0), trained[2]).count() == 0
    assert qr.learn(docs, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")).rules == ()


def test_lasso_fit_meets_its_optimality_conditions():
    rng = np.random.default_rng(2)
    holds = rng.random((400, 6)) < 0.5
    labels = (rng.random(400) < np.where(holds[:, 0], 0.9, 0.2)).astype(int)
    weights, bias = qr.fit_weights(holds, labels, 0.02, steps=5000)
    slope = holds.T @ (1 / (1 + np.exp(-(holds @ weights + bias))) - labels) / 400
    assert weights[0] > 1 and np.allclose(slope[weights != 0], -0.02 * np.sign(weights[weights != 0]), atol=1e-5)
    assert (np.abs(slope) <= 0.02 + 1e-5).all()
