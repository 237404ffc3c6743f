"""Web archives: write pages as sharded WARC files and read them back.

The writer sorts pages by id into key ranges, the shards, and starts a new file whenever
the compressed size passes a limit.  Shards follow from the ids and their count alone, so
the same pages always give the same files.  All headers, lengths and digests are made
anew.  A page whose payload equals an earlier one's becomes a revisit record that refers
to the first such page.

Each task writes under a temporary name and renames finished files; names depend on the
shard only, so a repeated task replaces its own files with equal ones.  The manifest, a
Parquet table written last, lists what belongs to the archive; readers open nothing else,
so leftovers of lost executors are never read.  Files go through ``pyarrow.fs``, which
reaches local and shared folders and the common object stores.

Defined cases: a null payload is empty; empty payloads equal each other; a page without an
id is always a response; repeated rows of one page and payload are responses all; a
missing address becomes ``about:blank``; an empty table gives an archive without files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
CAPTURED_AT = "2024-01-01T00:00:00Z"
MANIFEST = "file string, records long, compressed_bytes long, sha1 string"
_NO_ID = 1 << 64


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The page's id as a URN; ids are signed 64-bit numbers."""
    return f"<{uuid.UUID(int=_NO_ID if page_id is None else page_id % _NO_ID).urn}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number == _NO_ID else number - _NO_ID if number >= _NO_ID // 2 else number


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str) -> bytes:
    """One WARC record: the HTTP response, or only its headers if it revisits another."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
        "WARC-Date": CAPTURED_AT, "WARC-Target-URI": target, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = record_id(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _RollingWriter:
    """Writes the records of one shard after another, each record a gzip member."""

    def __init__(self, folder: str, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.shard, self.part, self.stream = file_bytes, None, 0, None
        self.finished: list[tuple[str, int, int, str]] = []

    def add(self, shard: int, record: bytes) -> None:
        if self.stream and (shard != self.shard or self.size >= self.file_bytes):
            self.close()
        if shard != self.shard:
            self.shard, self.part = shard, 0
        if not self.stream:
            self.name = f"part-{shard:06d}-{self.part:05d}.warc.gz"
            self.temporary = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
            self.records, self.size, self.digest = 0, 0, hashlib.sha1()
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.stream.write(member)
        self.digest.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.finished.append((self.name, self.records, self.size, self.digest.hexdigest()))
            self.stream, self.part = None, self.part + 1


def _shard_cuts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """First ids of the second and later shards, from a sample of 64 ids a shard that
    depends on the ids only."""
    total = pages.agg(F.count("*").alias("n"), F.sum(F.length("payload")).alias("size")).first()
    shards = max(1, -(-(total["size"] or 0) // shard_bytes))
    every = max(1, total["n"] // (64 * shards))
    if shards == 1:
        return np.empty(0, np.int64)
    sample = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").distinct().toArrow()
    ids = np.sort(sample["page_id"].drop_null().to_numpy())
    return np.unique(ids[(np.arange(1, shards) * len(ids)) // shards]) if len(ids) else ids


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload an earlier id already has.

    Digests are counted before they are joined, so a payload shared by any number of
    pages gives one row on the small side.
    """
    digests = pages.select("page_id", F.sha1("payload").alias("digest")).filter("page_id IS NOT NULL")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return digests.join(shared, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                  shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all pages below ``folder``, a new folder, and return the manifest."""
    spark = pages.sparkSession
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    cuts = _shard_cuts(pages, shard_bytes)

    @F.pandas_udf("long")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(0).to_numpy(np.int64), "right"))

    # A revisit notice sorts before its page, so the writer knows it when the page comes.
    rows = pages.select("page_id", F.lit(1).alias("is_page"), "url", "payload",
                        F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
    notices = revisits(pages).select("page_id", F.lit(0).alias("is_page"), F.lit(None).cast("string").alias("url"),
                                     F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    ordered = (rows.unionAll(notices).withColumn("shard", shard_of("page_id")).repartitionById(len(cuts) + 1, F.col("shard").cast("int"))
               .sortWithinPartitions("shard", "page_id", "is_page", "url", "payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _RollingWriter(folder, file_bytes)
        of_page, firsts = None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                page, is_page, url_, payload, digest, first, shard = (c[row].as_py() for c in batch.columns)
                if not is_page:
                    if page != of_page:
                        of_page, firsts = page, {}
                    firsts[digest] = first
                    continue
                sha1 = hashlib.sha1(payload)
                first = firsts.get(sha1.hexdigest()) if page == of_page else None
                writer.add(shard, build_record(page, url_, payload, first, base64.b32encode(sha1.digest()).decode()))
        writer.close()
        columns = list(zip(*writer.finished)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["file", "records", "compressed_bytes", "sha1"])

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def read_records(stream) -> Iterator[Record]:
    """Records of an open archive file, one gzip member at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        member, unpacker = [], zlib.decompressobj(31)
        while True:
            member.append(unpacker.decompress(rest))
            if unpacker.eof:
                rest = unpacker.unused_data
                break
            if not (rest := stream.read(1 << 20)):
                raise ValueError("the archive file ends inside a record")
        head, block = b"".join(member).split(b"\r\n\r\n", 1)
        headers = _headers(head)
        http, payload = block[:int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
        yield Record(headers, _headers(http), payload)


def read_archive(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record the manifest lists; payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows: list[tuple] = []
                size = 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for r in read_records(stream):
                        digest, kind = r.headers["WARC-Payload-Digest"].removeprefix("sha1:"), r.headers["WARC-Type"]
                        if kind == "response" and payload_digest(r.payload) != digest:
                            raise ValueError(f"{name}: the payload of {r.headers['WARC-Record-ID']} is damaged")
                        first = r.headers.get("WARC-Refers-To")
                        rows.append((page_of(r.headers["WARC-Record-ID"]), r.headers["WARC-Target-URI"],
                                     int(r.http["Content-Length"]), digest, kind, page_of(first) if first else None)
                                    + ((r.payload,) if with_payload else ()))
                        size += len(r.payload) if with_payload else 0
                        if len(rows) >= 10_000 or size > 16 << 20:
                            yield to_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    fields = [("page_id", pa.int64(), "long"), ("url", pa.string(), "string"), ("payload_bytes", pa.int64(), "long"),
              ("payload_digest", pa.string(), "string"), ("record_type", pa.string(), "string"), ("refers_to", pa.int64(), "long"),
              ("payload", pa.binary(), "binary")][:7 if with_payload else 6]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*rows), fields)], [f[0] for f in fields])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, ", ".join(f"{n} {kind}" for n, _, kind in fields))
