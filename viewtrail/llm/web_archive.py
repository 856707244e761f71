"""Web archives: WARC files with a two-level capture index.

Every page becomes one gzip member of a WARC file. Where several captures
have the same large payload, one is a response and the others are revisit
records that refer to it.

The index sorts captures by URL key (host reversed, so that a domain's pages
lie together). Each shard of the sorted keys is a file of compressed blocks
with a sparse directory that names only the first key of each block. A
lookup finds the shard, then the block, then the line by binary search, and
reads just that block and the record's range of the archive.

Files go below a folder that all executors share. A task writes under a name
of its own and only finished tasks' files enter the index, so a repeated or
lost task leaves no trace in it.

Defined cases: a null payload is empty; a null URL has an empty key; captures
of one URL are told apart by page_id; repeated rows become records of their
own, of which a lookup returns the first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.tables import cut, slices

BLOCK_LINES = 1000
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: Column, page_id: Column) -> Column:
    """``com,example,www)/path 09223372036854775815``: sorts by domain, then
    path, then page."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), r"[\x00-\x20]", "%20")
    order = F.lpad((page_id.cast("decimal(20,0)") + F.lit(str(2 ** 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, F.lit(" "), order)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, html and ``refers_to``: of pages with equal payloads of
    at least ``least_bytes``, the page of the largest id, for all others."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).where("page_id is not null")
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    large = digests.where(F.col("size") >= least_bytes)
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    revisits = (large.join(last.where("first < refers_to"), "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    return pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2 ** 64)}>"


def page_of(identifier: str) -> int:
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return number - 2 ** 64 if number >= 2 ** 63 else number


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=chr(37) + ':/?#[]@!$&()*+,;=~-._')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """What a record says of its capture; the payload of a response is
    checked against the digest."""
    head, block = raw.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": kind, "refers_to": page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None,
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html, digest, refers_to) as WARC files;
    returns key, file, start and size of every record."""
    pages = pages.withColumn("key", capture_key(F.col("url"), F.col("page_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, name, at = None, "", 0
        for batch in slices(batches):
            rows = []
            for r in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                raw = gzip.compress(warc_record(r["page_id"], r["url"], r["html"].encode(), r["digest"],
                                                r["refers_to"], date), 3, mtime=0)
                out.write(raw)
                rows.append((r["key"], name, at, len(raw)))
                at += len(raw)
            if rows:
                out.flush()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "file", "start", "size"])
        if out is not None:
            out.close()

    return pages.select("page_id", "url", "html", "digest", "refers_to", "key").mapInArrow(
        write, "key string, file string, start long, size long")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted captures as shards of compressed blocks. Returns each
    shard's first key and name, one entry for each writing task."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, lines, directory, at, out = uuid.uuid4().hex, [], [], 0, None

        def close_block() -> None:
            nonlocal at, lines
            raw = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(raw)
            directory.append(f"{lines[0].split(chr(9))[0]}\t{at}\t{len(raw)}")
            at, lines = at + len(raw), []

        for batch in slices(batches):
            for r in batch.to_pylist():
                out = out or store.open_output_stream(f"{base}/{name}.blocks", compression=None)
                lines.append(f"{r['key']}\t{r['file']}\t{r['start']}\t{r['size']}")
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            out.close()
            with store.open_output_stream(f"{base}/{name}.directory", compression=None) as f:
                f.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0].split("\t")[0]]), pa.array([name])],
                                             ["first", "name"])

    shards = captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, "first string, name string")
    return sorted((r.first, r.name) for r in shards.collect())


class CaptureIndex:
    """Reads single records by key. Holds one shard's directory and one
    block at a time; lookups in key order read each of them once."""

    def __init__(self, folder: str, shards: list[tuple[str, str]]):
        self.store, self.base = fs.FileSystem.from_uri(folder)
        self.shards = shards
        self.shard = self.block = self.archive = None

    def _range(self, name: str, start: int, size: int) -> bytes:
        if self.archive is None or self.archive[0] != name:
            self.archive = (name, self.store.open_input_file(f"{self.base}/{name}"))
        return self.archive[1].read_at(size, start)

    def find(self, key: str) -> bytes | None:
        at = bisect_right(self.shards, key, key=lambda s: s[0]) - 1
        if at < 0:
            return None
        name = self.shards[at][1]
        if self.shard is None or self.shard[0] != name:
            with self.store.open_input_stream(f"{self.base}/{name}.directory", compression=None) as f:
                entries = [line.split("\t") for line in f.read().decode().split("\n")]
            self.shard = (name, [e[0] for e in entries], [(int(e[1]), int(e[2])) for e in entries])
        place = bisect_right(self.shard[1], key) - 1
        if self.block is None or self.block[0] != (name, place):
            with self.store.open_input_file(f"{self.base}/{name}.blocks") as f:
                start, size = self.shard[2][place]
                lines = [x.split("\t") for x in gzip.decompress(f.read_at(size, start)).decode().split("\n")]
            self.block = ((name, place), [x[0] for x in lines], lines)
        found = bisect_right(self.block[1], key) - 1
        if found < 0 or self.block[1][found] != key:
            return None
        _, file, start, size = self.block[2][found]
        return gzip.decompress(self._range(file, int(start), int(size)))


def read_captures(wanted: DataFrame, folder: str, shards: list[tuple[str, str]]) -> DataFrame:
    """Records of the ``wanted`` captures (url, page_id), read through the
    index. Captures that it lacks are left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, shards)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in slices(batches):
            rows, size = [], 0
            for key in batch.column("key").to_pylist():
                if (raw := index.find(key)) is not None:
                    rows.append(parse_record(raw))
                    size += len(raw)
                if size > 16_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    keys = wanted.where("page_id is not null").select(capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def archive_pages(pages: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write archives and index of ``pages`` below ``folder``; returns the
    index's shards, which ``read_captures`` takes."""
    return write_index(cut(write_archives(with_revisits(pages), folder)), folder)
