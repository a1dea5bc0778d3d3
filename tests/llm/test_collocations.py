"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from webdelta.llm import collocations as col

SCHEMA = "doc_id long, text string, lang string, phrase string, times long, words string"


def plain_collocations(rows, top):
    words, phrases = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            phrases.update((lang, tuple(own[i:i + n])) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    found = {key: a for key, a in phrases.items() if len(key[1]) > 1 and a >= 10}
    rows = []
    for (lang, phrase), a in found.items():
        inside = any(g == lang and len(p) > len(phrase) and 100 * b >= 50 * a
                     and any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))
                     for (g, p), b in found.items())
        if not inside:
            cuts = [(phrases[lang, phrase[:k]], phrases[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return ranked


def sample_rows():
    rng = np.random.default_rng(5)
    vocabulary = ["Die", "die", "a", "b", "c", "É", "é", "x y", "\U0001f600", "of", "the", "￿"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", " ! "]
    rows = [("".join(rng.choice(vocabulary, p=np.array([3, 5, 2, 2, 1, 1, 1, 1, 1, 4, 4, 1]) / 26) + rng.choice(ends)
                     for _ in range(rng.integers(1, 120))), ["en", "de", None][i % 3]) for i in range(90)]
    return rows + rows[:20] + [(None, "en"), ("", None), (" .\n\t", "de"), ("same " * 5000, "en"), ("", "fr")]


def test_collocations_equal_a_plain_count(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, g, "x", 1, "y") for i, (t, g) in enumerate(rows)], SCHEMA).repartition(5)
    for top in (2000, 7):
        got = sorted(tuple(r) for r in col.collocations(docs, top=top).collect())
        assert got == sorted(plain_collocations(rows, top))
    assert len(got) == 21


def test_every_window_lies_in_one_chunk():
    for text, _ in sample_rows():
        for size in (2, 4):
            windows = Counter()
            for chunk in col.chunks_of(text, size - 1, chunk_words=3):
                words = chunk.split(" ")
                windows.update(zip(*(words[k:] for k in range(size))))
            whole = [c for c in col.chunks_of(text, size - 1, chunk_words=1 << 23)]
            words = whole[0].split(" ") if whole else []
            assert windows == Counter(zip(*(words[k:] for k in range(size))))


def test_no_documents_give_no_collocations(spark):
    assert col.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_counts_stay_exact(spark):
    count = 3_000_000_000_001
    rows = [("en", "a", count), ("en", "b", count + 1), ("en", "a b", count), ("en", "", 3 * count)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, times long")
    candidates = spark.createDataFrame([("en", "a b", ["a", "b"], count)], "lang string, phrase string, words array<string>, a long")
    assert col._weakest_cuts(candidates, counts).first()["score"] == 10**6 * count * count // (count * (count + 1))
