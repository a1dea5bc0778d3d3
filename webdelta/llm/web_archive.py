"""Web pages in WARC archives with a two-level capture index.

Pages are written as WARC/1.1 records, each its own gzip member, so a record
can be read by its byte range alone.  Of pages with equal payloads of at least
``REVISIT_BYTES`` bytes only the one with the greatest id carries the payload;
the others are revisit records that refer to it.

The index sorts captures by URL key, the host reversed (``org,example)/path``),
and packs them into compressed blocks.  A sparse directory holds the first
and last key of every block.  A lookup searches the directory, then the block,
both by bisection, and reads the byte ranges found.  Blocks grow with the
archive so that the directory never exceeds about ``MOST_BLOCKS`` entries,
which bounds what is sent to every task.

Each attempt at a write task makes files of its own names, and only files of
successful attempts get into the table of captures, so lost executors leave at
worst an unused file.  A null page is an empty payload and a null URL has the
key ``)/``.  Repeated rows and rows without an id become records of their own;
the latter get a random record id and are never revisits.  An empty table
gives an empty archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdelta.llm.storage import written

REVISIT_BYTES = 1000
BLOCK_LINES = 3000
MOST_BLOCKS = 100_000
ARCHIVE_BYTES = 1 << 30
READ_AT_ONCE = 1 << 22

CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then path and query, so pages of a site are neighbours."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    path = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path), F.lit(")/"))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    if value >> 64:  # a random id
        return None
    return value - (1 << 64) if value >> 63 else value


def _frame(rows: list[tuple], fields: str) -> pd.DataFrame:
    """Rows of a schema such as ``CAPTURE``; ids stay whole numbers beside nulls."""
    frame = pd.DataFrame(rows, columns=[field.split()[0] for field in fields.split(", ")], dtype=object)
    return frame.astype({name: "Int64" for name in ("page_id", "refers_to") if name in frame})


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, whose payload is left out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD`` in one WARC record; a revisit has no payload but its size and digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        payload = None
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = fields.get("WARC-Refers-To")
    return (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), payload, size, digest,
            fields["WARC-Type"], None if refers_to is None else _page_id(refers_to))


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``, the page that carries an equal payload; null where the page carries its own."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("digest", F.sha1(payload))
    sums = pages.where((F.octet_length(payload) >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    carriers = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(carriers, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def archive_uri(folder: str) -> str:
    """The folder as pyarrow names it: Hadoop's ``s3a`` and ``s3n`` are its ``s3``."""
    return re.sub("^s3[an]://", "s3://", folder)


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into archives below ``folder``; returns the table of captures.

    ``folder`` is a path or URI that every executor can write to, on any file system pyarrow knows.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(archive_uri(folder))
        system.create_dir(root, recursive=True)
        out = name = None
        try:
            for frame in frames:
                rows = []
                for key, page_id, url, html, refers_to in frame.itertuples(index=False):
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out, at = system.open_output_stream(f"{root}/{name}", compression=None), 0
                    page_id, refers_to = (None if pd.isna(value) else int(value) for value in (page_id, refers_to))
                    data = gzip.compress(record_bytes(page_id, url, (html or "").encode(), refers_to, date), 6, mtime=0)
                    out.write(data)
                    rows.append((key, page_id, name, at, len(data)))
                    at += len(data)
                    if at >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                yield _frame(rows, CAPTURE)
        finally:
            if out is not None:
                out.close()

    rows = _with_revisits(pages.select("page_id", "url", "html"))
    ready = rows.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("string"), "url", "html",
                        F.col("refers_to").cast("string"))
    return written(ready.mapInPandas(write, CAPTURE), "captures")


def build_index(captures: DataFrame) -> DataFrame:
    """Blocks of captures in key order: block, first_key, last_key and the compressed lines.

    The ids take part in the order, so a URL with very many captures spreads over blocks and tasks.
    """
    size = max(BLOCK_LINES, captures.count() // MOST_BLOCKS)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, number = [], 0
        for frame in frames:
            rest += frame[["key", "page_id", "file", "offset", "length", "part"]].values.tolist()
            while len(rest) >= size:
                yield block(rest[:size], number)
                rest, number = rest[size:], number + 1
        if rest:
            yield block(rest, number)

    def block(lines: list[list], number: int) -> pd.DataFrame:
        data = zlib.compress("\n".join(json.dumps([line[0], None if pd.isna(line[1]) else int(line[1]), *line[2:5]]) for line in lines).encode())
        return pd.DataFrame({"block": [(lines[0][5] << 32) + number], "first_key": [lines[0][0]],
                             "last_key": [lines[-1][0]], "lines": [data]})

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "file", "offset")
    ordered = ordered.withColumn("page_id", F.col("page_id").cast("string"))  # ids beside nulls would become fractions
    return written(ordered.withColumn("part", F.spark_partition_id()).mapInPandas(
        pack, "block long, first_key string, last_key string, lines binary"), "capture-index")


def find_captures(index: DataFrame, keys: DataFrame) -> DataFrame:
    """All captures of the given URL keys (a column ``key``), found through the index."""
    order = sorted((r["first_key"].encode(), r["last_key"].encode(), r["block"])
                   for r in index.select("first_key", "last_key", "block").toLocalIterator())
    directory = index.sparkSession.sparkContext.broadcast(tuple(zip(*order)) or ((), (), ()))

    def blocks_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, last, block = directory.value
        for frame in frames:
            yield pd.DataFrame([(block[i], key) for key in frame["key"]
                                for i in range(bisect_left(last, key.encode()), bisect_right(first, key.encode()))],
                               columns=["block", "key"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lines, keys in zip(frame["lines"], frame["keys"]):
                captures = [json.loads(line) for line in zlib.decompress(lines).decode().split("\n")]
                place = [c[0].encode() for c in captures]
                yield _frame([captures[i] for key in keys for i in range(
                    bisect_left(place, key.encode()), bisect_right(place, key.encode()))], CAPTURE)

    asked = keys.select("key").distinct().mapInPandas(blocks_of, "block long, key string")
    return (asked.groupBy("block").agg(F.collect_set("key").alias("keys")).join(index.select("block", "lines"), "block")
            .select("lines", "keys").mapInPandas(search, CAPTURE))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read captures back from the archives below ``folder`` by their byte ranges.

    Captures are put in file order, so neighbouring ranges are read together.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(archive_uri(folder))
        source = name = None
        for frame in frames:
            rows = []
            for file, offset, length in frame.itertuples(index=False):
                if file != name:
                    if source is not None:
                        source.close()
                    source, name, start, data = system.open_input_file(f"{root}/{file}"), file, 0, b""
                if not start <= offset <= offset + length <= start + len(data):
                    start, data = offset, source.read_at(max(length, READ_AT_ONCE), offset)
                rows.append(parse_record(gzip.decompress(data[offset - start:offset - start + length])))
                if len(rows) == 500:
                    yield _frame(rows, RECORD)
                    rows = []
            yield _frame(rows, RECORD)

    return (captures.select("file", "offset", "length").repartitionByRange("file", "offset")
            .sortWithinPartitions("file", "offset").mapInPandas(read, RECORD))
