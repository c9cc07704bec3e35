"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.mixing import word_count
from ledgerline.session import materialize

PIECES = "doc_id {}, start bigint, length int, sequence_id bigint, capacity int, offset int"


def fill_bins(lengths: np.ndarray, capacities: tuple[int, ...], bin_cost: int) -> list[tuple[int, list[int]]]:
    """Bins as (capacity, lengths held), for lengths up to the largest capacity.

    The longest piece left opens a bin.  For every permitted size that holds it, the rest of
    the bin is filled on trial with the piece that leaves least room, again and again; the
    size with the least cost per item is opened.  A bin costs its capacity and ``bin_cost``.
    """
    left = np.bincount(lengths, minlength=max(capacities) + 1).tolist()
    below = list(range(len(left)))  # the largest length in stock up to each length, found lazily

    def stocked(length: int) -> int:
        path = []
        while length > 0 and not (left[length] and below[length] == length):
            path.append(length)
            length = below[length] if below[length] < length else length - 1
        for x in path:
            below[x] = length
        return length

    bins = []
    while longest := stocked(max(capacities)):
        best = None
        for capacity in (c for c in capacities if c >= longest):
            held, used, room = [longest], {longest: 1}, capacity - longest
            length = stocked(room)
            while length:
                if left[length] > used.get(length, 0):
                    held.append(length)
                    used[length] = used.get(length, 0) + 1
                    room -= length
                    length = stocked(min(length, room))
                else:
                    length = stocked(length - 1)
            content = capacity - room
            size = min(c for c in capacities if c >= content)
            cost = (size + bin_cost) / content
            if best is None or cost <= best[0]:
                best = cost, size, held
        for length in best[2]:
            left[length] -= 1
        bins.append(best[1:])
    return bins


def pack_documents(documents: DataFrame, capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192), bin_cost: int = 32, block: int = 50_000,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Assign every document to sequences; a document takes its words and one separator.

    Documents longer than the largest capacity are cut into pieces of that length and a
    remainder.  Pieces are dealt into blocks of about ``block``, each packed on its own, which
    leaves at most a few loose sequences per block.  Each sequence ends up in the smallest
    permitted size that holds it.

    Returns one row per piece: doc_id, start (first item within the document), length,
    sequence_id, capacity and offset (place in the sequence).  Null and empty texts take one
    separator; rows that repeat an id are packed one by one, null ids are allowed, and other
    columns are ignored.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    sizes = documents.select(F.col(id_column).alias("doc_id"), (word_count(F.col(text_column)) + 1).alias("size"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(largest).cast("long"))).alias("start")
    pieces = materialize(sizes.select("doc_id", "size", start).select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(largest)).cast("int").alias("length"),
                                                                      F.monotonically_increasing_id().alias("row")), "pieces")
    blocks = max(1, math.ceil(pieces.count() / block))
    names = PIECES.format(documents.schema[id_column].dataType.simpleString())

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        by_length = np.argsort(lengths, kind="stable")
        following = np.searchsorted(lengths[by_length], np.arange(largest + 2)).tolist()
        rows, places = [], []
        first = table.column("block")[0].as_py() << 32
        for number, (capacity, held) in enumerate(fill_bins(lengths, capacities, bin_cost)):
            offset = 0
            for length in held:
                rows.append(by_length[following[length]])
                following[length] += 1
                places.append((first + number, capacity, offset))
                offset += length
        taken = table.select(["doc_id", "start", "length"]).take(pa.array(rows, pa.int64()))
        for name, kind, values in zip(("sequence_id", "capacity", "offset"), (pa.int64(), pa.int32(), pa.int32()), zip(*places)):
            taken = taken.append_column(name, pa.array(values, kind))
        return taken

    return pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).groupBy("block").applyInArrow(pack, names)
