"""Word sequences that occur together more often than chance, per language.

Texts are cut into overlapping chunks by prefix-free parsing: a chunk ends
wherever the hash of a pair of words hits a fixed pattern, so equal passages
give equal chunks wherever they stand.  The distinct chunks form a dictionary
with their frequencies, and phrases are counted once per distinct chunk,
weighted by that frequency.  Neighbouring chunks share as many words as a
phrase can have beyond its first; a phrase belongs to the chunk that holds its
first word outside that overlap, so no occurrence counts twice.

Phrases lie within pieces of a text, which end at punctuation and line ends.
A null or empty text has no words, a null language is ``und``.  Texts of any
length are read whole.  Repeated rows count as often as they occur.  An empty
table gives no rows.  Only the columns ``text`` and ``lang`` are used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from webdelta.llm.storage import written

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
PARTS = 64
CHUNK_WORDS = 32
HELD_CHUNKS = 100_000
ROWS_AT_ONCE = 1000
BYTES_AT_ONCE = 6 << 20
BUCKET_BYTES = 12 << 20
MOST_TASKS = 50_000

# Upper-case ASCII is folded by bytes.lower(); pieces end at these characters. 0xFF never occurs in UTF-8.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"
TO_BREAKS = bytes.maketrans(PIECE_ENDS, BREAK * len(PIECE_ENDS))


def chunks_of(text: str | None, overlap: int, chunk_words: int = CHUNK_WORDS) -> Iterator[str]:
    """Overlapping chunks of the text: words, and line feeds between pieces, joined by spaces."""
    words = (text or "").encode().lower().translate(TO_BREAKS).replace(BREAK, b" \xff ").split()
    if not words:
        return
    words += [BREAK] * overlap
    hashes = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    mixed = (hashes[:-1] * np.uint32(0x9E3779B1) ^ hashes[1:]) * np.uint32(0x85EBCA6B)
    cuts = np.flatnonzero((mixed >> np.uint32(8)) % np.uint32(chunk_words) == 0)
    cuts = cuts[(cuts > 0) & (cuts < len(words) - overlap)].tolist()
    for start, end in zip([0, *cuts], [*cuts, len(words) - overlap]):
        yield b" ".join(words[start:end + overlap]).replace(BREAK, b"\n").decode()


def chunk_dictionary(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Distinct chunks (lang, chunk) of all texts with their frequency ``times``."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = defaultdict(int)
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                for chunk in chunks_of(text, longest - 1):
                    held[lang, chunk] += 1
            if len(held) >= HELD_CHUNKS:
                yield pd.DataFrame([(*key, times) for key, times in held.items()], columns=["lang", "chunk", "times"])
                held.clear()
        if held:
            yield pd.DataFrame([(*key, times) for key, times in held.items()], columns=["lang", "chunk", "times"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (texts.mapInPandas(parse, "lang string, chunk string, times long")
            .groupBy("lang", "chunk").agg(F.sum("times").alias("times")))


def _text(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words.to_pylist()), dtype=np.uint64, count=len(words))


def _counted_phrases(chunks: pa.Table, longest: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct phrases of the chunks as (keys, times, hashes), one word longer each time.

    A key is the language, a line feed and the phrase.  The first keys have no
    words and count all words of their language.  Words are numbered within the
    batch, so phrases are compared as numbers and spelt out once.
    """
    texts = chunks["chunk"].combine_chunks().cast(pa.large_string())
    words = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(words).to_numpy()
    coded = words.flatten().dictionary_encode()
    word, vocabulary = coded.indices.to_numpy(), coded.dictionary
    stop = pc.index(vocabulary, _text("\n")).as_py()
    starts = word != stop
    for k in range(1, longest):
        starts[np.cumsum(sizes) - k] = False
    at = np.flatnonzero(starts)
    times = np.repeat(chunks["times"].to_numpy(), sizes)[at]
    langs = chunks["lang"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    group = np.repeat(langs.indices.to_numpy(), sizes)[at].astype(np.int64)
    keys = pc.binary_join_element_wise(langs.dictionary, _text("\n"), _text(""))
    word_hashes, hashes = _hashes(vocabulary), _hashes(keys)
    yield keys, np.bincount(group, times, len(keys)).astype(np.int64), hashes
    for k in range(longest):
        last = word[at + k]
        alive = last != stop
        at, times = at[alive], times[alive]
        found, group = np.unique(group[alive] * len(vocabulary) + last[alive], return_inverse=True)
        before, last = found // len(vocabulary), found % len(vocabulary)
        keys = pc.binary_join_element_wise(keys.take(pa.array(before)), vocabulary.take(pa.array(last)), _text(" " if k else ""))
        hashes = (hashes[before] ^ (hashes[before] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word_hashes[last]
        yield keys, np.bincount(group, times, len(keys)).astype(np.int64), hashes


def _packed(chunks: pa.Table, longest: int, buckets: int) -> pd.DataFrame:
    """The phrases of the chunks as one compressed row per bucket of hash values."""
    keys, times, hashes = zip(*_counted_phrases(chunks, longest))
    bucket = ((np.concatenate(hashes) >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, times, bucket = pa.concat_arrays(keys).take(pa.array(order)), np.concatenate(times)[order], bucket[order]
    ends = np.frombuffer(keys.buffers()[1], np.int64)[:len(keys) + 1]
    letters = memoryview(keys.buffers()[2])
    rows = []
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
        body = np.diff(ends[a:b + 1]).tobytes() + times[a:b].tobytes() + letters[ends[a]:ends[b]]
        rows.append((bucket[a], b - a, len(body), pa.compress(body, "zstd", asbytes=True)))
    return pd.DataFrame(rows, columns=["bucket", "n", "size", "body"])


def _unpacked(n: int, size: int, body: bytes) -> pa.Table:
    body = pa.decompress(body, size, "zstd")
    ends = np.concatenate([[0], np.cumsum(np.frombuffer(body, np.int64, n))])
    keys = pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends), body.slice(16 * n))
    return pa.table({"key": keys, "times": np.frombuffer(body, np.int64, n, 8 * n)})


def phrase_counts(dictionary: DataFrame, buckets: int, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least_count`` times or more, with their count ``times``.

    The empty phrase of a language counts all its words.  Phrases travel in
    compressed lists, one for each batch of chunks and bucket.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                held.append(batch.slice(start, ROWS_AT_ONCE))
                size += pc.sum(pc.binary_length(held[-1]["chunk"])).as_py()
                if size >= BYTES_AT_ONCE:
                    yield _packed(pa.Table.from_batches(held), longest, buckets)
                    held, size = [], 0
        if size:
            yield _packed(pa.Table.from_batches(held), longest, buckets)

    def merged(held: list[pa.Table]) -> pd.DataFrame:
        sums = pa.concat_tables(held).group_by("key", use_threads=False).aggregate([("times", "sum")])
        wanted = pc.or_(pc.greater_equal(sums["times_sum"], least_count), pc.ends_with(sums["key"], "\n"))
        sums = sums.filter(wanted)
        parts = [key.rpartition("\n") for key in sums["key"].to_pylist()]
        return pd.DataFrame({"lang": [p[0] for p in parts], "phrase": [p[2] for p in parts], "times": sums["times_sum"].to_numpy()})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_bucket, held = None, []
        for frame in frames:
            for bucket, n, size, body in frame.itertuples(index=False):
                if held and bucket != open_bucket:
                    yield merged(held)
                    held = []
                open_bucket = bucket
                held.append(_unpacked(n, size, body))
        if held:
            yield merged(held)

    packed = dictionary.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pandas(frame) for frame in pack(batches)), "bucket long, n long, size long, body binary")
    # A few large rows per bucket while there are few buckets: then one bucket per task keeps its batches small.
    return (packed.repartition(min(buckets, MOST_TASKS), "bucket").sortWithinPartitions("bucket")
            .mapInPandas(merge, "lang string, phrase string, times long"))


def _part(start, length):
    return F.array_join(F.slice("words", start, length), " ")


def _weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score of each candidate at the cut that explains it best, with the counts ``l`` and ``r`` of both parts."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
        _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    return (cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
            .withColumn("together", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"))
            .withColumn("apart", exact("l") * exact("r"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("together div apart").alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _covered(candidates: DataFrame) -> DataFrame:
    """For each phrase inside longer candidates, the count ``longer`` of the most frequent of them."""
    size = F.size("words")
    return (candidates.where(size > 2)
            .withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
            .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
            .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``; a large language is thinned out in parts first."""
    order = F.desc("score"), F.desc("a"), "phrase"
    within = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    best = parts.withColumn("rank", within("lang", "part")).where(F.col("rank") <= top)
    return best.withColumn("rank", within("lang").cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    A phrase that occurs ``a`` times scores ``1000000 * a * a / (l * r)``,
    rounded down, where ``l`` and ``r`` are the counts of its two parts at the
    cut with the lowest score.  Phrases under ``least_count`` occurrences are
    left out, as are those of which at least ``covered_percent`` per cent of
    the occurrences may lie in one longer phrase.  ``n`` is the number of words
    of the language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = written(phrase_counts(chunk_dictionary(docs, longest), size // BUCKET_BYTES + 16, longest, least_count), "phrase-counts")
    candidates = (counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
                  .select("lang", "phrase", "words", F.col("times").alias("a")))
    inside = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False))
    scored = _weakest_cuts(candidates, counts).join(_covered(candidates), ["lang", "phrase"], "left").where(~inside)
    total = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return _best(scored, top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
