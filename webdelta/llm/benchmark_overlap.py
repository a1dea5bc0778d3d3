"""Benchmark passages inside documents, found despite small edits.

An item of n characters that occurs in a document with at most e edits shares
at least n - q + 1 - q*e of its q-grams with it (the q-gram lemma), and all of
them lie on neighbouring diagonals, document position minus item position.
Shared q-grams are therefore counted in overlapping bands of diagonals.  Bands
that meet the bound are verified by an alignment confined to the band.

Documents often quote only a part of a long item.  Items longer than
``PART_CHARS`` are therefore also searched in overlapping parts of that length,
each with its own bound and edit budget.  An item found whole is reported as a
whole, otherwise by its best part.

Texts are compared in lower case with every run of white space as one space.
Null and repeated items or texts are allowed: null texts match nothing, and
repeated documents are searched each by itself.  Items shorter than
``MIN_CHARS`` characters, such as brief questions, would resemble too much if
edits were allowed; they are found where they occur unchanged and cut no word
of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 8
EDIT_SHARE = 0.1
MIN_CHARS = 40
PART_CHARS = 150
PART_STEP = 75
BLOCK_CHARS = 2_000_000
PIECE_CHARS = 100_000
ALIGNED_CHARS = 1_000_000
FILTER_BITS = 20
NO_CHARACTER = 0xFFFFFFFF
CHECK_EVERY = 16
CLOSED = 1 << 30  # the cost of a diagonal outside the band
# First and last code of the scripts that put no spaces between words: Thai to Burmese, Khmer, and East Asian ones.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xFFFF), (0x20000, 0x3FFFF))

MATCH_TYPE = "item_id long, start long, end long, edits long"


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each position on, built from hashes of 1, 2 and 4 characters."""
    hashes, size = codes.astype(np.uint64), 1
    while size < Q and len(hashes):
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:]
        size *= 2
    return hashes


def _stretch(codes: np.ndarray, start: int, size: int) -> np.ndarray:
    """``size`` codes from ``start`` on; places outside the text hold a code that equals no character."""
    out = np.full(size, NO_CHARACTER, dtype=np.uint32)
    low, high = max(start, 0), min(start + size, len(codes))
    if low < high:
        out[low - start:high - start] = codes[low:high]
    return out


def _columns(rows: list[np.ndarray], length: int, fill: int, dtype: type) -> np.ndarray:
    """The rows as columns of one array, filled up to ``length``."""
    out = np.full((len(rows), length), fill, dtype=dtype)
    for line, row in zip(out, rows):
        line[:len(row)] = row
    return np.ascontiguousarray(out.T)


def banded_edits(items: list[np.ndarray], regions: list[np.ndarray], first: list[np.ndarray],
                 budgets: list[int]) -> list[np.ndarray | None]:
    """Edits that turn each item into a part of its region, by the diagonal on which the part ends.

    ``first`` holds the cost of beginning on each diagonal of an item's band; a
    region is as long as the item and the band together.  All items advance
    together by one character at a time, the longest in the first columns, so
    that those still unfinished are always neighbours.  Edits never fall on the
    way, so an item beyond its budget is given up and gets None.
    """
    order = np.array(sorted(range(len(items)), key=lambda k: -len(items[k])))
    size, width = max(map(len, items)), max(map(len, first))
    text = _columns([items[k] for k in order], size, NO_CHARACTER, np.uint32)
    region = _columns([regions[k] for k in order], size + width, NO_CHARACTER, np.uint32)
    costs = _columns([first[k] for k in order], width, CLOSED, np.int32)
    least = np.where(costs == CLOSED, CLOSED, 0).astype(np.int32)
    ends, most = np.array([-len(items[k]) for k in order]), np.array([budgets[k] for k in order])
    steps = np.arange(width, dtype=np.int32)[:, None]
    for i in range(size):
        if i % CHECK_EVERY == 0:
            left = costs.min(axis=0) <= most
            if not left.all():
                order, ends, most = order[left], ends[left], most[left]
                text, region, costs, least = (a[:, left] for a in (text, region, costs, least))
        n = np.searchsorted(ends, -i)
        if not n:
            break
        row = costs[:, :n]
        change = row + (region[i:i + width, :n] != text[i, :n])
        np.minimum(change[:-1], row[1:] + 1, out=change[:-1])
        change -= steps
        np.minimum.accumulate(change, axis=0, out=change)
        change += steps
        np.maximum(change, least[:, :n], out=row)
    rows = {k: row for k, row, budget in zip(order.tolist(), costs.T, most) if row.min() <= budget}
    return [rows[k][:len(first[k])] if k in rows else None for k in range(len(items))]


class Candidate(NamedTuple):
    """A band of diagonals, from ``diagonal`` to ``diagonal + width``, that may hold an item."""

    item: np.ndarray
    codes: np.ndarray
    diagonal: int
    width: int
    budget: int


def align(candidates: list[Candidate]) -> list[tuple[int, int, int] | None]:
    """Fewest edits, start and end of each candidate's item in its text, or None beyond the edit budget."""
    out: list[tuple[int, int, int] | None] = [None] * len(candidates)
    rows = banded_edits([c.item for c in candidates],
                        [_stretch(c.codes, c.diagonal, len(c.item) + c.width) for c in candidates],
                        [np.zeros(c.width + 1, dtype=np.int32) for c in candidates],
                        [c.budget for c in candidates])
    good = [(k, c, int(row.min()), min(len(c.codes), c.diagonal + len(c.item) + int(row.argmin())))
            for k, (c, row) in enumerate(zip(candidates, rows)) if row is not None]
    if good:
        # From the end backwards, now with a fixed beginning, to find where the passage starts.
        back = banded_edits([c.item[::-1] for _, c, _, _ in good],
                            [_stretch(c.codes[:end][::-1], -edits, len(c.item) + 2 * edits) for _, c, edits, end in good],
                            [np.abs(np.arange(2 * edits + 1) - edits) for _, _, edits, _ in good],
                            [edits for _, _, edits, _ in good])
        for (k, c, edits, end), row in zip(good, back):
            out[k] = edits, max(0, end - len(c.item) - int(row.argmin()) + edits), end
    return out


def _batches(texts: Iterable[str], longest: int) -> Iterator[list[tuple[int, int, str]]]:
    """Pieces (text number, begin, characters) in batches of bounded size.

    Long texts are cut into pieces that overlap by more than the ``longest`` item and its band.
    """
    batch, chars, overlap = [], 0, 2 * longest
    length = max(PIECE_CHARS, 4 * overlap)
    for number, text in enumerate(texts):
        for begin in range(0, max(1, len(text) - overlap), length):
            batch.append((number, begin, text[begin:begin + length + overlap]))
            chars += len(batch[-1][2])
            if chars >= length:
                yield batch
                batch, chars = [], 0
    if batch:
        yield batch


@cache
def _in_words() -> np.ndarray:
    """For every code whether it is a letter or digit of a script that puts spaces between words."""
    known = np.array([chr(code).isalnum() for code in range(0x110000)])
    for first, last in UNSPACED:
        known[first:last + 1] = False
    return known


class PhraseIndex:
    """Short items by length and hash, found where a text holds them unchanged between word boundaries."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, list[int]] = {}
        for item_id, text in items:
            self.ids.setdefault(text, []).append(item_id)
        hashes: dict[int, list[int]] = {}
        for text in self.ids:
            codes = _codes(text)
            hashes.setdefault(len(codes), []).append(int(self._hashes(codes, np.zeros(1, dtype=np.int64), len(codes))[-1][0]))
        self.hashes = {size: np.unique(np.array(own, dtype=np.uint64)) for size, own in hashes.items()}
        self.longest = max(hashes)

    @staticmethod
    def _hashes(codes: np.ndarray, at: np.ndarray, longest: int) -> list[np.ndarray]:
        """Hashes of the first 1, 2 ... ``longest`` characters from each place on."""
        out = [codes[at].astype(np.uint64)]
        for size in range(1, longest):
            out.append(out[-1] * np.uint64(0x9E3779B97F4A7C15) + codes[at + size])
        return out

    def matches(self, texts: Iterable[str]) -> list[tuple[int, int, int, int, int]]:
        """First match (text number, item_id, start, end, edits) of every item in each normalised text."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for batch in _batches(texts, self.longest):
            joined = "\n".join(text for *_, text in batch)  # no normalised text has a line break, so no item crosses one
            starts = np.cumsum([0] + [len(text) + 1 for *_, text in batch[:-1]])
            codes = _codes(joined + "\n" * self.longest)
            word = _in_words()[codes]
            edge = np.concatenate([[True], ~(word[:-1] & word[1:])])
            at = np.flatnonzero(edge[:len(joined)])
            for size, hashes in enumerate(self._hashes(codes, at, self.longest), 1):
                if size not in self.hashes:
                    continue
                known = self.hashes[size]
                same = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                for place in at[same & edge[at + size]].tolist():
                    number, begin, _ = batch[piece := int(np.searchsorted(starts, place, side="right")) - 1]
                    start = begin + place - int(starts[piece])
                    for item_id in self.ids.get(joined[place:place + size], ()):
                        best[number, item_id] = min((start, start + size), best.get((number, item_id), (start, start + size)))
        return [(*key, start, end, 0) for key, (start, end) in sorted(best.items())]


def _parts(codes: np.ndarray) -> list[np.ndarray]:
    """Overlapping parts of a long item, the last one at its end; none of a short item."""
    last = len(codes) - PART_CHARS
    return [codes[at:at + PART_CHARS] for at in (*range(0, last, PART_STEP), last)] if last > 0 else []


class PassageIndex:
    """Q-grams of a block of benchmark items; behind the whole items follow the parts of the long ones."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        whole = [(item_id, _codes(text)) for item_id, text in items]
        self.n_whole = len(whole)
        self.items = whole + [(item_id, part) for item_id, codes in whole for part in _parts(codes)]
        sizes = np.array([len(codes) for _, codes in self.items], dtype=np.int64)
        self.budgets = np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - Q * self.budgets
        self.steps = 2 * self.budgets + 1
        grams = [_grams(codes) for _, codes in self.items]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item_of = np.repeat(np.arange(len(self.items)), [len(g) for g in grams])[order]
        self.offset_of = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self._slot(self.grams)] = True
        self.longest = int(sizes.max())

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)

    def bands(self, pieces: list[str]) -> list[tuple[int, int, int]]:
        """(piece, item, first diagonal) of every band with enough shared q-grams."""
        codes = _codes("\n".join(pieces))  # no normalised text has a line break, so no item's q-gram crosses one
        starts = np.cumsum([0] + [len(piece) + 1 for piece in pieces[:-1]])
        grams = _grams(codes)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        if not len(at):
            return []
        count = self.count[found]
        posting = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        piece = np.searchsorted(starts, at, side="right") - 1
        item, diagonal = self.item_of[posting], np.repeat(at - starts[piece], count) - self.offset_of[posting]
        span = len(codes) + 2 * self.longest
        key = (np.repeat(piece, count) * len(self.items) + item) * span + diagonal // self.steps[item] + self.longest
        bins, grams_in = np.unique(key, return_counts=True)
        keys, place = np.unique(np.concatenate([bins, bins - 1]), return_inverse=True)
        shared = np.bincount(place, np.concatenate([grams_in, grams_in]))
        keys = keys[shared >= self.needed[keys // span % len(self.items)]]
        piece, item = np.divmod(keys // span, len(self.items))
        return list(zip(piece.tolist(), item.tolist(), ((keys % span - self.longest) * self.steps[item]).tolist()))

    def _candidates(self, texts: Iterable[str]) -> Iterator[tuple[int, int, int, Candidate]]:
        """(text number, item, begin, candidate) of every band; only the text around the band, from ``begin``, is held."""
        for batch in _batches(texts, self.longest):
            for piece, item, diagonal in self.bands([text for _, _, text in batch]):
                number, begin, text = batch[piece]
                codes = self.items[item][1]
                width, budget = 2 * int(self.steps[item]), int(self.budgets[item])
                low = max(0, diagonal - budget)
                around = _codes(text[low:max(0, diagonal + len(codes) + width)])
                yield number, item, begin + low, Candidate(codes, around, diagonal - low, width, budget)

    def matches(self, texts: Iterable[str]) -> list[tuple[int, int, int, int, int]]:
        """Best match (text number, item_id, start, end, edits) of every item found in each normalised text."""
        best: dict[tuple[int, int], tuple[bool, int, int, int]] = {}
        candidates = self._candidates(texts)
        while some := list(islice(candidates, max(1, ALIGNED_CHARS // self.longest))):
            for (number, item, begin, _), found in zip(some, align([c for *_, c in some])):
                if found:
                    key = number, self.items[item][0]
                    match = item >= self.n_whole, found[0], begin + found[1], begin + found[2]
                    best[key] = min(match, best.get(key, match))
        return [(*key, start, end, edits) for key, (_, edits, start, end) in sorted(best.items())]


class BenchmarkIndex:
    """A block of benchmark items of any length: long ones are found despite edits, short ones unchanged."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        short = [item for item in items if len(item[1]) < MIN_CHARS]
        long = [item for item in items if len(item[1]) >= MIN_CHARS]
        self.indexes = ([PhraseIndex(short)] if short else []) + ([PassageIndex(long, edit_share)] if long else [])

    def matches(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Matches (text number, item_id, start, end, edits) of all items in the normalised texts."""
        return [match for index in self.indexes for match in index.matches(texts)]


def passage_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's normalised items in blocks of bounded size."""
    block, chars = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    for row in rows.toLocalIterator():
        text = normalised(row["text"])
        if not text:
            continue
        block.append((row["item_id"], text))
        chars += len(text)
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, start, end, edits.

    Positions count characters of the normalised text; of an item quoted in part
    they and the edits are those of its best part.  A benchmark larger than
    one block is searched block by block, each with a pass over the documents,
    so what a task holds does not grow with the benchmark.
    """
    spark: SparkSession = docs.sparkSession
    found = None
    for block in passage_blocks(benchmark):
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, edit_share))

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                ids = frame["doc_id"].tolist()
                rows = [(ids[number], *match) for number, *match in index.value.matches([normalised(text) for text in frame["text"]])]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        # Ids travel as text: beside a null, pandas would turn numbers into floats and round them.
        texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").where("text is not null")
        part = texts.mapInPandas(search, f"doc_id string, {MATCH_TYPE}").withColumn("doc_id", F.col("doc_id").cast("long"))
        found = part if found is None else found.unionAll(part)
    if found is None:
        return spark.createDataFrame([], f"doc_id long, {MATCH_TYPE}")
    return found
