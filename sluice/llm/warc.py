"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file: records are grouped into frames that
decompress on their own, and a last, skippable frame holds the seek table of
the public seekable format, the compressed and uncompressed size of each
frame.  Any Zstandard reader can read a bundle as one stream.  Writing returns
an index with a row for each record: its bundle, its frame and its place in the
frame; reading one record costs one frame.

Pages with equal payloads are stored once.  The one with the largest id is a
``response`` record; the others are ``revisit`` records that refer to it.

Tasks write bundles themselves, each under a name of its own, so a repeated
task leaves files that no index row mentions.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Uncompressed bytes after which a frame, and compressed bytes after which a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Magic numbers of the seekable format: skippable frame and seek table footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: One fixed date: the pages carry no time of their own.
DATE = "1970-01-01T00:00:00Z"
INDEX = "page_id long, bundle string, frame int, start long, length long"


def filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store of a path or URI such as file:, hdfs: or s3a:."""
    return pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))  # Spark's names for the same store


def record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; without a payload it revisits ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload or b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", DATE), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if url is not None:  # control characters would end the line
        fields.insert(3, ("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + body + b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        head, _, rest = data.partition(b"\r\n\r\n")
        lines = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
        headers = lines(head)
        http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
        return cls(headers, lines(http), payload)


class BundleWriter:
    """Writes one bundle; `add` returns where a record lies."""

    def __init__(self, path: str):
        store, name = filesystem(path)
        self.file, self.sizes, self.buffer, self.written = store.open_output_stream(name, compression=None), [], bytearray(), 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int, int]:
        if len(self.buffer) >= FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), len(self.buffer), len(data)
        self.buffer += data
        return place

    def end_frame(self) -> None:
        frame = self.compressor.compress(bytes(self.buffer))
        self.file.write(frame)
        self.sizes.append((len(frame), len(self.buffer)))
        self.written += len(frame)
        self.buffer.clear()

    def close(self) -> None:
        if self.buffer:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *size) for size in self.sizes)
        self.file.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE))
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        store, name = filesystem(path)
        self.file = store.open_input_file(name)
        end = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * frames, end - 9 - 8 * frames)
        self.places, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.places.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)


def write_bundles(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write every page to bundles in ``folder`` and return the index (see ``INDEX``).

    ``pages`` has page_id, url and html; other columns are left out.  A null
    html is an empty payload and a null url leaves out its header.  Payloads
    shorter than ``least_revisit`` bytes are stored each time.  Rows that
    repeat an id are records of their own.  The folder must exist and be shared.
    The index is lazy: each evaluation writes bundles anew, so write it to a
    table or checkpoint it before reading.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = (rows.select("page_id", "digest", F.length("payload").alias("size")).where(F.col("size") >= least_revisit)
             .groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    linked = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when((F.length("payload") >= least_revisit) & (F.col("page_id") < F.col("first_id")), F.col("first_id")))
    slim = linked.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                         F.length("payload").cast("long").alias("size"), "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name = None, ""
        for batch in batches:
            index = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                page_id, url, content, size, digest, refers_to = row
                if writer is None:
                    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(name)
                base32 = base64.b32encode(bytes.fromhex(digest)).decode()
                index.append((page_id, name, *writer.add(record(page_id, url, content, size, base32, refers_to))))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["page_id", "bundle", "frame", "start", "length"])
        if writer:
            writer.close()

    return slim.mapInArrow(write, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows point to, with what their payload really is.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest (bare base32 SHA-1) and payload, which is null for a revisit;
    its size and digest are those of the full payload that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = number = reader = None
        frame = b""
        number_of = lambda name: int(name.rpartition(":")[2].rstrip(">"))
        for batch in batches:
            rows = []
            for page_id, bundle, at, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle != path:
                    path, number, reader = bundle, None, BundleReader(bundle)
                if at != number:
                    number, frame = at, reader.frame(at)
                found = Record.parse(frame[start:start + length])
                headers, revisit = found.headers, found.headers["WARC-Type"] == "revisit"
                digest = (headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                          else base64.b32encode(hashlib.sha1(found.payload).digest()).decode())
                rows.append((page_id, headers.get("WARC-Target-URI"), headers["WARC-Type"],
                             number_of(headers["WARC-Refers-To"]) if revisit else None,
                             int(found.http["Content-Length"]) if revisit else len(found.payload), digest,
                             None if revisit else found.payload))
                if len(rows) == 256:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), kinds)],
                                                       names=[name for name, _ in kinds])
    ordered = index.select("page_id", "bundle", "frame", "start", "length").repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame", "start")
    return ordered.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                    "payload_digest string, payload binary")
