"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a series of independent Zstandard frames, each holding whole records, followed by
a skippable frame with the sizes of all frames.  A reader finds any record from its frame
number and offset, decompressing that frame alone; ordinary Zstandard tools read the file too.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.exchange import parts_for
from ledgerline.session import materialize, scratch_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer
INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it; Spark's names for S3 are understood too."""
    scheme, colon, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}{colon}{rest}")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit names the page with the same payload and has no content."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    content = payload if refers_to is None else b""
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(content)}", "", ""]).encode() + content + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


class BundleWriter:
    """Write records to one bundle, a frame at a time."""

    def __init__(self, path: str):
        self.path = path
        system, inner = file_system(path)
        self.file = system.open_output_stream(inner, compression=None)  # frames are compressed here
        self.frames: list[tuple[int, int]] = []
        self.pending: list[bytes] = []
        self.held = self.written = 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame, offset in the frame, and length of the record."""
        if self.held and self.held + len(data) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.held, len(data)
        self.pending.append(data)
        self.held += len(data)
        return place

    def flush(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
            self.file.write(packed)
            self.frames.append((len(packed), self.held))
            self.written += len(packed)
            self.pending, self.held = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Read single frames of a bundle through its seek table."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.sizes = np.frombuffer(self.file.read_at(8 * count, end - 9 - 8 * count), "<u4").reshape(count, 2).astype(np.int64)
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number].tolist()
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[number])), max_output_size=size)


def write_bundles(pages: DataFrame, folder: str | None = None, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of (page_id, url, html), and return the index of records.

    Of pages with equal content of at least ``least_bytes``, the one with the least id is
    written in full and the others refer to it; null html is empty content.  Rows with a null
    id are written too, and rows that repeat id and content are each written in full.  The
    index has page_id, bundle, frame, offset and length.  Bundles go below ``folder``, a
    location that all executors share; by default a new one below the checkpoint folder.
    Every attempt of a task writes files of its own, and only those in the index count.
    """
    folder = folder or scratch_path(pages.sparkSession, "bundles")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file:///") else folder
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    firsts = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first"))
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, index = None, []
        for batch in batches:
            for page in batch.to_pylist():
                if writer is None:
                    system, inner = file_system(folder)
                    system.create_dir(inner, recursive=True)
                    writer = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                index.append((page["page_id"], writer.path, *writer.add(record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], date))))
                if writer.written >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                                 ["page_id", "bundle", "frame", "offset", "length"])
                index = []
        if writer:
            writer.close()

    return materialize(rows.mapInArrow(write, INDEX), "records")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records back: page_id, url, record_type, refers_to, payload_digest,
    payload_bytes and content, which is null for revisits.  Contents are checked.

    Many tasks share a bundle, eight frames at a time, and each holds one frame in memory.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "content"]
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None

    def content_of(data: bytes) -> tuple:
        fields, content = parse(data)
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
            raise ValueError(f"content of {fields['WARC-Record-ID']} does not match its digest")
        return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page(fields.get("WARC-Refers-To")), digest,
                int(fields["WARC-Payload-Length"]), None if revisit else content)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for bundle, held in groupby(places, key=lambda p: p[0]):
            reader = BundleReader(bundle)
            for number, records in groupby(held, key=lambda p: p[1]):
                frame = reader.frame(number)
                rows = [content_of(frame[offset: offset + length]) for *_, offset, length in records]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            reader.file.close()

    tasks = parts_for(index.agg(F.sum("length")).first()[0] or 0, 8 << 20)
    frames = index.select("bundle", "frame", "offset", "length").repartition(tasks, "bundle", F.floor(F.col("frame") / 8)).sortWithinPartitions("bundle", "frame", "offset")
    return frames.mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, content binary")
