"""WARC archives in seekable Zstandard bundles.

Each task writes its records to one bundle: independent frames of about
``FRAME_BYTES``, then a seek table in a skippable frame, as the Zstandard
seekable format defines it. An index maps each record to its bundle, frame and
place inside the frame, so one record costs one frame to read. Payloads that
occur more than once are stored once; the other records are revisits.

A bundle's name is unique to the attempt that wrote it, and only the index of
finished tasks is kept, so repeated or lost tasks leave no record twice.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import staged
from tiffin.session import fresh_run_dir

FRAME_BYTES = 1 << 20
#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
LEVEL = 3
RECORD_NAME = "urn:page:"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for (compressed, plain) frame sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(position, compressed size) of each frame of a bundle, from its last bytes."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    table, at, out = file.read_at(8 * count, size - 9 - 8 * count), 0, []
    for compressed, _ in struct.iter_unpack("<II", table):
        out.append((at, compressed))
        at += compressed
    return out


def warc_record(page: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC 1.1 record; a revisit keeps the HTTP header, with the payload's length, and not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD_NAME}{'' if page is None else page}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             *([f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{RECORD_NAME}{refers_to}>"] if revisit else []),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, data[end + 4:at]
        at += 4


def _location(path: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a URI in Hadoop's spelling."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, place = _location(path)
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        frames: list[tuple[int, int]] = []
        index: list[tuple[int | None, int, int, int]] = []
        frame = bytearray()
        file = None
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, html, refers_to, revisit = (batch.column(i)[row].as_py() for i in range(5))
                record = warc_record(page, url, (html or "").encode(), date, refers_to, revisit)
                index.append((page, len(frames), len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    file = file or _created(store, place)
                    packed = compress(bytes(frame))
                    file.write(packed)
                    frames.append((len(packed), len(frame)))
                    frame.clear()
        if index:
            file = file or _created(store, place)
            if frame:
                packed = compress(bytes(frame))
                file.write(packed)
                frames.append((len(packed), len(frame)))
            file.write(seek_table(frames))
            file.close()
            pages, numbers, starts, sizes = zip(*index)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pages, pa.int64()), pa.array([path] * len(pages)), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())], ["page_id", "bundle", "frame", "start", "size"])
    return run


def _created(store: fs.FileSystem, place: str) -> pa.NativeFile:
    store.create_dir(place.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(place, compression=None)


def write_archives(pages: DataFrame, folder: str | None = None, date: str | None = None) -> DataFrame:
    """Write a record per row of (page_id, url, html) and return the stored index.

    The index has page_id, bundle, frame, and start and size inside the plain
    frame. Of records with equal payloads of at least ``LEAST_SHARED_BYTES``
    the one with the largest page_id is the response. A null html is an empty
    payload, a null url an empty one; repeated rows with that page_id are
    all responses. ``folder`` must be reachable by every executor.
    """
    folder = folder or fresh_run_dir(pages.sparkSession, "archives")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha1("html"))
    shared = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("refers_to")).where("n > 1").drop("n"))
    rows = pages.join(shared, "digest", "left").withColumn(
        "revisit", F.col("refers_to").isNotNull() & ~F.col("refers_to").eqNullSafe(F.col("page_id")))
    return staged(rows.select("page_id", "url", "html", "refers_to", "revisit").mapInArrow(
        _write(folder, date), "page_id bigint, bundle string, frame int, start int, size int"), "archive-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name) if (name := name.strip("<>").removeprefix(RECORD_NAME)) else None
    for batch in batches:
        for bundle, wanted in zip(batch.column("bundle").to_pylist(), batch.column("frame").to_pylist()):
            store, place = _location(bundle)
            with store.open_input_file(place) as file:
                at, size = read_seek_table(file)[wanted]
                plain = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
            rows = []
            for fields, block in read_records(plain):
                header, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["WARC-Type"] == "revisit"
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{bundle}: {fields['WARC-Record-ID']} does not match its digest")
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"], fields["WARC-Target-URI"],
                             int(header.rpartition(b" ")[2]), digest, number(fields["WARC-Refers-To"]) if revisit else None,
                             None if revisit else payload))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["page_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"])


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the frames that ``index`` names, read through the bundles' seek tables.

    Payloads of responses are checked against their digests; revisits have a
    null payload and name the response that holds it.
    """
    frames = index.select("bundle", "frame").distinct()
    return frames.mapInArrow(_read, "page_id bigint, record_type string, url string, payload_bytes bigint, "
                                    "payload_digest string, refers_to bigint, payload binary")


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages, then read every record back from the bundles."""
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
