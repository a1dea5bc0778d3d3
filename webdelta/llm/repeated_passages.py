"""Passages repeated word for word, found by fixed-block anchors.

A window of 20 words that occurs twice holds, in either place, a block of 10
words that begins at a multiple of 10.  So every document's non-overlapping
blocks of 10 words are the index, and all rolling windows of 10 words probe
it.  Hits are extended: the 20-word windows around a hit are compared as a
whole, and every window that also starts earlier in the corpus is marked.
Marked windows that overlap make up the maximal repeats, whose words go.

Hashes travel in packed arrays, one row per batch of documents and bucket of
hash values.  A hash that occurs several times in a batch is sent once, so a
passage that a third of all documents share costs one entry per batch.

"Earlier" means a smaller doc_id, or the same document and an earlier start.
A null text has no words.  Rows without an id are compared with nothing and
keep all words; rows that repeat an id are treated alike, and a repeat of the
same place in them is no earlier occurrence.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW_WORDS = 20
BLOCK_WORDS = WINDOW_WORDS // 2
BUCKET_BYTES = 16 << 20
WINDOWS_AT_ONCE = 1 << 20
PACKED = "bucket int, settled boolean, keys binary, docs binary, places binary"
PLACE = "doc_id long, place int"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # on bytes: cut at ASCII white space only


def _rolling(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` words."""
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n, factor = max(0, len(words) - size + 1), np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolled *= factor
        rolled += hashes[k:k + n]
    return rolled ^ (rolled >> np.uint64(32))


def _squeezed(values: np.ndarray) -> bytes:
    """Compressed differences of neighbours, their bytes in order of significance: the high ones are mostly zero."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zlib.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes(), 1)


def _restored(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _batches(entries: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Collect (doc_id, keys, places) of documents into arrays (keys, docs, places) of bounded size."""
    held, size = [], 0
    for doc_id, keys, places in entries:
        for at in range(0, len(keys), WINDOWS_AT_ONCE):
            own = keys[at:at + WINDOWS_AT_ONCE]
            held.append((own, np.full(len(own), doc_id, dtype=np.int64), places[at:at + WINDOWS_AT_ONCE]))
            size += len(own)
            if size >= WINDOWS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _packed(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, settled: np.ndarray,
            buckets: int, key_type=np.uint32) -> pd.DataFrame:
    """One row per bucket; settled entries need no comparison and travel without their keys.

    Within a bucket of bounded size, half of a key tells windows apart well enough to find candidates.
    """
    bucket = ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64) * 2 + settled
    order = np.argsort(bucket, kind="stable")
    keys, docs, places, bucket = keys[order], docs[order], places[order], bucket[order]
    keys = keys if key_type is np.uint64 else (keys >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pd.DataFrame([
        (int(bucket[a]) // 2, bool(bucket[a] % 2), b"" if bucket[a] % 2 else keys[a:b].tobytes(),
         _squeezed(docs[a:b]), _squeezed(places[a:b]))
        for a, b in zip(cuts, [*cuts[1:], len(bucket)])], columns=["bucket", "settled", "keys", "docs", "places"])


def _per_bucket(packed: DataFrame, choose, key_type) -> DataFrame:
    """Places of all settled entries, and of those that ``choose(keys, docs, places)`` marks in each bucket."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_bucket, held = None, []
        for frame in frames:
            for bucket, settled, keys, docs, places in frame.itertuples(index=False):
                docs, places = _restored(docs, np.int64), _restored(places, np.uint32)
                if settled:
                    yield pd.DataFrame({"doc_id": docs, "place": (places >> 1).astype(np.int32)})
                    continue
                if bucket != open_bucket:
                    yield from chosen(held)
                    open_bucket, held = bucket, []
                held.append((np.frombuffer(keys, key_type), docs, places))
        yield from chosen(held)

    def chosen(held: list[tuple]) -> Iterator[pd.DataFrame]:
        if held:
            keys, docs, places = map(np.concatenate, zip(*held))
            mark = choose(keys, docs, places)
            yield pd.DataFrame({"doc_id": docs[mark], "place": (places[mark] >> 1).astype(np.int32)})

    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(compare, PLACE)


def _anchored(docs: DataFrame, buckets: int) -> DataFrame:
    """Places of 10-word windows that equal a fixed block elsewhere."""

    def rolled(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = _words(text)
                if len(words) >= WINDOW_WORDS:
                    keys = _rolling(words, BLOCK_WORDS)
                    place = np.arange(len(keys), dtype=np.uint32)
                    yield doc_id, keys, place * 2 + (place % BLOCK_WORDS == 0)  # the last bit marks fixed blocks

    def probes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, owners, places in _batches(rolled(frames)):
            places = places.astype(np.uint32)
            _, first, inverse, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            fixed = np.zeros(len(first), dtype=np.uint32)
            fixed[inverse[places & 1 == 1]] = 1
            repeated = count[inverse] > 1
            in_order = np.argsort(first)  # in the order of the texts, places differ little and compress well
            first, fixed = first[in_order], fixed[in_order]
            yield _packed(np.concatenate([keys[first], keys[repeated]]), np.concatenate([owners[first], owners[repeated]]),
                          np.concatenate([places[first] | fixed, places[repeated]]),
                          np.repeat([0, 1], [len(first), repeated.sum()]), buckets)

    def hits(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
        indexed = np.zeros(len(count), dtype=bool)
        indexed[inverse[places & 1 == 1]] = True
        return indexed[inverse] & (count[inverse] > 1)

    return _per_bucket(docs.mapInPandas(probes, PACKED), hits, np.uint32)


def _repeated_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """Starts of 20-word windows that also start earlier; ``docs`` has the places of hits as ``hits``."""

    def rolled(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for frame in frames:
            for doc_id, text, hits in zip(frame["doc_id"], frame["text"], frame["hits"]):
                if hits is None or not len(hits):
                    continue
                keys = _rolling(_words(text), WINDOW_WORDS)
                near = np.asarray(hits)[:, None] - np.arange(BLOCK_WORDS + 1)
                place = np.unique(near[(near >= 0) & (near < len(keys))])
                yield int(doc_id), keys[place], place.astype(np.uint32) * 2

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, owners, places in _batches(rolled(frames)):
            later = starts_later(keys, owners, places)
            order = np.lexsort((places, owners, keys))
            first = np.sort(order[np.flatnonzero(np.diff(keys[order], prepend=~keys[order][:1]))])
            yield _packed(np.concatenate([keys[first], keys[later]]), np.concatenate([owners[first], owners[later]]),
                          np.concatenate([places[first], places[later]]),
                          np.repeat([0, 1], [len(first), later.sum()]), buckets, np.uint64)

    def starts_later(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Entries whose key also has an entry with a smaller (doc, place)."""
        order = np.lexsort((places, docs, keys))
        sorted_keys = keys[order]
        run = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
        first = order[np.repeat(run, np.diff([*run, len(keys)]))]
        mark = np.zeros(len(keys), dtype=bool)
        mark[order] = (docs[order] != docs[first]) | (places[order] != places[first])
        return mark

    return _per_bucket(docs.mapInPandas(windows, PACKED), starts_later, np.uint64)


def without_repeats(words: list[bytes], starts: np.ndarray) -> list[bytes]:
    """The words that no window beginning at one of ``starts`` covers."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + WINDOW_WORDS, len(words)), -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept_text, its remaining words.

    The documents are dealt by id once; both joins use that exchange.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)

    def with_places(places: DataFrame, name: str) -> DataFrame:
        found = texts.join(places.groupBy("doc_id").agg(F.collect_set("place").alias(name)), "doc_id", "left")
        # Ids travel as text: beside a null, pandas would turn numbers into floats and round them.
        return found.withColumn("doc_id", F.col("doc_id").cast("string"))

    hits = _anchored(texts.where("doc_id is not null"), buckets)
    repeats = _repeated_windows(with_places(hits, "hits"), buckets)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, starts in zip(frame["text"], frame["starts"]):
                words = _words(text)
                kept = words if starts is None else without_repeats(words, np.asarray(starts, dtype=np.int64))
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])
            ids = [None if i is None else int(i) for i in frame["doc_id"]]
            out.insert(0, "doc_id", pd.array(ids, dtype="Int64"))
            yield out

    return with_places(repeats, "starts").mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
