"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it.  Two texts are linked when their fingerprints differ in at most
``radius`` bits, and linked texts form groups.

Equal fingerprints are reduced to one row first.  The 64 bits are cut into
``parts`` parts; two fingerprints within the radius agree on at least
``parts - radius`` of them, so one shard per choice of that many parts, and per
value they take, holds every linked pair together.  Each shard's fingerprints form a BK-tree, whose
children are keyed by their Hamming distance to the parent, and a search
follows only the edges within the radius.  A shard with more than
``shard_size`` fingerprints is dealt into chunks, and the tree of each chunk
is sent to every other chunk, so no task holds more than two chunks.

A null text counts as empty; texts without words have fingerprint zero and
are linked like any others.  Rows without an id keep their group's id but never
name it; repeated rows fall into one group.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from webdelta.llm.components import component_labels
from webdelta.llm.storage import written

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
ALL_BITS = (1 << BITS) - 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's lower-cased word shingles, as an unsigned integer."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(n, start + HASHES_AT_ONCE))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint_of(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints as bigint, the 64 bits read as a signed number."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return signed(text)


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), BITS // 4, "0"))


class BKTree:
    """Fingerprints whose children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        new, at = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values within ``radius`` bits, in no particular order."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            open_nodes += [child for edge, child in self.children[at].items()
                           if distance - radius <= edge <= distance + radius]


class _Forest:
    """Joins numbered items and tells which joins were new."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, item: int) -> int:
        while (up := self.parent.get(item, item)) != item:
            self.parent[item] = self.parent.get(up, up)
            item = up
        return item

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _shard_masks(parts: int, radius: int) -> list[int]:
    """Bit masks of every choice of ``parts - radius`` parts, as signed numbers."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = (sum(group) for group in combinations(masks, parts - radius))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in chosen]


def parts_for(fingerprints: int, radius: int, shard_size: int) -> int:
    """The fewest parts with which that many fingerprints fill their shards to ``shard_size`` at most, on average."""
    parts = radius + 1
    while fingerprints >> (BITS // parts * (parts - radius)) > shard_size:
        parts += 1
    return parts


def _sharded(nodes: DataFrame, radius: int, parts: int, shard_size: int) -> DataFrame:
    """Copy each fingerprint to its shards; large shards are dealt into pairs of chunks."""
    masks = F.array(*[F.lit(mask).cast("long") for mask in _shard_masks(parts, radius)])
    sharded = nodes.select("node", "value", F.posexplode(masks).alias("choice", "mask")).select(
        "node", "value", "choice", F.col("value").bitwiseAND(F.col("mask")).alias("prefix"))
    large = (sharded.groupBy("choice", "prefix").agg(F.count("*").alias("n")).where(F.col("n") > shard_size)
             .select("choice", "prefix", F.ceil(F.col("n") / shard_size).cast("int").alias("chunks")))
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("value"), F.col("chunks")).cast("int")
    dealt = sharded.join(large, ["choice", "prefix"], "left").withColumn("chunks", chunks).withColumn("own", own)
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "choice", "prefix", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("probe"), "value", "node")


def linked_nodes(nodes: DataFrame, radius: int = 3, parts: int | None = None, shard_size: int = 4096) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within ``radius`` bits.

    ``nodes`` has one row (node, value) per distinct fingerprint.  Within a
    shard, links that join nothing new are left out, so a dense group yields
    fewer links than it has members.  ``parts`` follows from the number of
    fingerprints unless it is given.
    """
    if parts is None:
        parts = parts_for(nodes.count(), radius, shard_size)
    keys = ["choice", "prefix", "low", "high"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = tree = forest = node_of = None
        for frame in frames:
            links = []
            columns = [frame[name].tolist() for name in (*keys, "probe", "value", "node")]
            for choice, prefix, low, high, probe, value, node in zip(*columns):
                if shard != (choice, prefix, low, high):
                    shard, tree, forest, node_of = (choice, prefix, low, high), BKTree(), _Forest(), []
                value &= ALL_BITS
                if low == high or probe:
                    links += [(node, node_of[at]) for at in tree.near(value, radius)
                              if forest.join(node, node_of[at])]
                if not probe:
                    tree.add(value)
                    node_of.append(node)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (_sharded(nodes, radius, parts, shard_size).repartition(*keys)
            .sortWithinPartitions(*keys, "probe").mapInPandas(search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                          parts: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint) and component_id.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  More ``parts`` mean more copies of each fingerprint, but far
    smaller shards; by default their number grows with the table.
    """
    prints = written(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                 fingerprint_of(F.col(text), shingle_words).alias("value")), "fingerprints")
    nodes = written(prints.groupBy("value").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    known = nodes.where("node is not null")
    labels = component_labels(linked_nodes(known, radius, parts))
    groups = nodes.join(labels, "node", "left").select(
        "value", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "value").select("doc_id", F.col("value").alias("fingerprint"), "component_id")
