"""Drop lines that many documents share, keeping them in one document.

Lines are compared by a 128-bit hash.  The hashes are dealt into ranges and sorted by hash,
then document, so each task streams over its range, passes the first document that holds a
line and drops the line from all later ones.  A line held by a third of all documents
spreads over several ranges; one total per edge of a range settles such groups.  The result
is a compressed bitmap of kept lines per document; texts are read again only to apply it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from ledgerline.session import materialize

KEY, VERSION, LINES = StructField("key", BinaryType()), StructField("version", LongType()), StructField("lines", BinaryType())
ARROW = {"key": pa.binary(), "version": pa.int64(), "lines": pa.binary(), "keep": pa.binary(), "text": pa.binary(), **dict.fromkeys(("number", "n_lines", "n_dropped"), pa.int32())}


def _line_numbers(text: bytes, min_length: int) -> dict[bytes, list[int]]:
    """Where each line of ``min_length`` code points and more stands, by its hash."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.split(b"\n")):
        line = line.strip().lower()  # of bytes, so white space and letters are those of ASCII
        if len(line) >= min_length and (len(line) >= 4 * min_length or len(line.decode()) >= min_length):
            found.setdefault(hashlib.blake2b(line, digest_size=16).digest(), []).append(number)
    return found


def _stream(frame: DataFrame, schema: StructType, rows_of: Callable[[Iterator[tuple]], Iterable[tuple]], size: int = 10_000) -> DataFrame:
    """Rows that ``rows_of`` makes of each partition's rows, read and returned in batches."""
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, held = dict(ARROW), []

        def rows():
            for batch in batches:
                types["doc_id"] = batch.schema.field("doc_id").type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(c, types[n]) for n, c in zip(names, zip(*held))], names)

        held_bytes = 0
        for row in rows_of(rows()):
            held.append(row)
            held_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
            if len(held) == size or held_bytes > 1 << 25:
                yield batch()
                held, held_bytes = [], 0
        if held:
            yield batch()

    return frame.mapInArrow(run, schema)


def _versions(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id and text as bytes; ``version`` tells rows apart that share an id but not the text."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("text"))


def repeated_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which lines of every document stay, as a compressed bitmap.

    Lines are compared without white space at both ends and without regard to the case of
    A-Z.  A line of at least ``min_length`` code points that at least ``min_documents``
    documents hold stays in the one with the largest id, wherever it stands there, and goes
    from all others.  Rows that share an id count as one document, as do those without an id,
    which rank lowest; a null or empty text is one empty line.  Returns one row per distinct
    id and text: doc_id, version (a hash of the text), n_lines, n_dropped and keep, the
    bitmap that ``keep_lines`` applies.  Other columns are ignored.
    """

    def line_hashes(rows):
        for doc_id, version, text in rows:
            yield None, doc_id, version, None, text.count(b"\n") + 1
            for digest, numbers in _line_numbers(text, min_length).items():
                yield digest, doc_id, version, np.array(numbers, np.int32).tobytes(), None

    def later_occurrences(rows):
        """Lines to drop, without a key.  Those with a key wait for the total of their key:
        the first and the last key of a range may go on in the ranges beside it."""
        digest, total = None, None
        for group, (digest, held) in enumerate(groupby(rows, key=lambda r: r[0])):
            waiting, count = [], 0  # what waited before belongs to a whole group that is too small
            for doc_id, same in groupby(held, key=lambda r: r[1]):
                count += 1
                if count == 1:
                    largest = doc_id
                if group == 0:
                    yield from ((*row, None) for row in same)
                elif count > 1:
                    waiting += same
                    if count >= min_documents:
                        yield from ((None, *row[1:], None) for row in waiting)
                        waiting = []
            total = (digest, largest, None, None, count)
            if group == 0:
                yield total
        if digest is not None and group:
            yield from ((*row, None) for row in waiting)
            yield total

    docs = _versions(documents, id_column, text_column)
    schema = StructType([KEY, docs.schema["doc_id"], VERSION, LINES, StructField("number", IntegerType())])
    found = materialize(_stream(docs, schema, line_hashes), "line-hashes")
    order = [F.col("key"), F.col("doc_id").desc_nulls_last()]
    ranges = found.where("key is not null").drop("number").repartitionByRange(*order).sortWithinPartitions(*order)
    passed = materialize(_stream(ranges, schema, later_occurrences), "later-lines")
    totals = passed.where("number is not null").groupBy("key").agg(F.sum("number").alias("total"), F.max("doc_id").alias("largest"))
    shared = F.broadcast(totals.where(F.col("total") >= min_documents))  # at most two keys of each range
    edges = passed.where("number is null and key is not null").join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("largest")))
    dropped = passed.where("number is null and key is null").unionByName(edges.drop("total", "largest"))

    def bitmaps(rows):
        for doc_id, version, number, lines in rows:
            keep = np.ones(number, bool)
            keep[np.frombuffer(b"".join(lines), np.int32)] = False
            yield doc_id, version, number, number - int(keep.sum()), zlib.compress(np.packbits(keep).tobytes())

    lines = found.where("key is null").unionByName(dropped).groupBy("doc_id", "version").agg(F.max("number").alias("number"), F.collect_list("lines").alias("lines"))
    return _stream(lines, StructType([docs.schema["doc_id"], VERSION, StructField("n_lines", IntegerType()), StructField("n_dropped", IntegerType()), StructField("keep", BinaryType())]), bitmaps)


def keep_lines(documents: DataFrame, lines: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the lines that ``lines``, from ``repeated_lines``, drops.

    Returns doc_id, n_lines, n_dropped and kept_text, the kept lines joined by line ends, one
    row per input row; a null text comes back empty.
    """
    docs = _versions(documents, id_column, text_column)
    same = docs["doc_id"].eqNullSafe(lines["doc_id"]) & (docs["version"] == lines["version"])
    joined = docs.join(lines, same).select(docs["doc_id"], "n_lines", "n_dropped", "keep", "text")

    def kept(rows):
        for doc_id, n_lines, n_dropped, keep, text in rows:
            if n_dropped:
                mask = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines)
                text = b"\n".join(compress(text.split(b"\n"), mask))
            yield doc_id, n_lines, n_dropped, text

    out = _stream(joined, StructType([docs.schema["doc_id"], StructField("n_lines", IntegerType()), StructField("n_dropped", IntegerType()), StructField("text", BinaryType())]), kept)
    return out.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"), F.col("text").cast("string").alias("kept_text"))
