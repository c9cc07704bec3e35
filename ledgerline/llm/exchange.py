"""Find equal keys across a corpus by exchanging packed arrays instead of rows.

Documents are dealt into parts.  A part sends one row per bucket with the keys that fall
into it and the places (item numbers within the part) they came from; each bucket compares
its keys and answers every part with the places that matched elsewhere.  Keys that repeat
within a part are settled there and travel once, so a passage found in a third of all
documents costs one entry per part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

ENTRIES = "bucket int, part int, keys binary, weights binary, places binary"
MATCHES = "part int, places binary"
ENTRY_SCHEMA = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("weights", pa.binary()), ("places", pa.binary())])
MATCH_SCHEMA = pa.schema([("part", pa.int32()), ("places", pa.binary())])


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Little-endian bytes, all lowest bytes first, then the next, ...; this compresses well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return planes[:width].tobytes()


def unpack(data: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, : planes.shape[0]] = planes.T
    return out.view(dtype).ravel()


def part_count(documents: DataFrame, text: str, part_bytes: int = 2 << 20, most: int = 1000) -> int:
    """Number of parts for a corpus: ``part_bytes`` of text each, and beyond ``most`` parts
    both number and size grow, which keeps the messages between parts few."""
    return parts_for(documents.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0, part_bytes, most)


def parts_for(total: int, part_bytes: int, most: int = 1000) -> int:
    """Number of parts for ``total`` bytes, see ``part_count``."""
    parts = math.ceil(total / part_bytes)
    return max(1, parts if parts <= most else math.isqrt(parts * most))


def deal(documents: DataFrame, id_column: str, text_column: str, parts: int, carried: Sequence[str] = ()) -> DataFrame:
    """Columns doc_id, text, part and, if any are to be carried along, a struct of those, shuffled by part once for every pass that groups by it.

    The part depends on id and text only, so null ids spread.
    """
    others = [F.struct(*(F.col(f"`{c}`") for c in carried)).alias("carried")] if carried else []
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), *others)
    return rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).repartition("part")


def deal_copies_together(documents: DataFrame, id_column: str, text_column: str, part_bytes: int = 2 << 20) -> tuple[DataFrame, int]:
    """Like ``deal``, with texts that begin alike in one part, and the number of parts.

    Copies then meet within their part, where what they repeat is settled without an
    exchange.  Beginnings shared by more than a quarter of a part's bytes are spread over
    several parts, so no group of copies can fill one; there are few such beginnings at most.
    """
    text = F.col(text_column).cast("string")
    alike = F.xxhash64(F.substring(text, 1, 64))
    sizes = documents.groupBy(alike.alias("alike")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"))
    sizes = materialize(sizes, "beginnings")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    parts = parts_for(total, part_bytes)
    share = total / parts / 4
    large = sizes.where(F.col("bytes") > share).select("alike", F.ceil(F.col("bytes") / max(share, 1)).alias("spread"))
    rows = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"), alike.alias("alike")).join(F.broadcast(large), "alike", "left")
    piece = F.pmod(F.xxhash64("doc_id", "text"), F.coalesce("spread", F.lit(1)))
    return rows.select("doc_id", "text", F.pmod(F.xxhash64("alike", piece), F.lit(parts)).cast("int").alias("part")).repartition("part"), parts


def in_order(part: pa.Table) -> pa.Table:
    """The part's rows in an order that every pass over them repeats."""
    return part.sort_by([("text", "ascending"), ("doc_id", "ascending")])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the keys, and where each run of equal keys begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(first)


def entries(part: int, buckets: int, keys: np.ndarray, places: np.ndarray, indexed: np.ndarray | None = None, width: int = 8) -> pa.Table:
    """Rows that carry a part's keys to their buckets.

    A place matches when its key is indexed at some other place; ``indexed`` marks the
    places that are in the index (all, if None).  ``width`` bytes of each key travel.
    """
    if not len(keys):
        return ENTRY_SCHEMA.empty_table()
    order, begins = _groups(keys)
    weight = np.ones(len(keys), np.int64) if indexed is None else indexed[order].astype(np.int64)
    held = np.add.reduceat(weight, begins)
    group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(keys))))
    settled = held[group] - weight > 0
    settled_places = np.sort(places[order[settled]])
    send = ~settled
    lead = begins[held > 1]  # several indexed places: one entry speaks for all, needing no answer
    send[lead] = True
    weight[lead] = 2
    order, weight = order[send], weight[send]
    key, place = keys[order], places[order]
    bucket = ((key >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    by = np.lexsort((place, bucket))
    key, place, weight, bucket = key[by], place[by], weight[by].astype(np.uint8), bucket[by]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    bounds = np.concatenate([[0], cuts, [len(bucket)]])
    rows = [(int(bucket[a]), part, pack(key[a:b], width), weight[a:b].tobytes(), pack(np.diff(place[a:b], prepend=0).astype(np.uint32)))
            for a, b in zip(bounds[:-1], bounds[1:])]
    if len(settled_places):
        rows.append((part % buckets, part, b"", b"", pack(np.diff(settled_places, prepend=0).astype(np.uint32))))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ENTRY_SCHEMA.types)], schema=ENTRY_SCHEMA)


def match(found: DataFrame, width: int = 8) -> DataFrame:
    """Answer the entries: per part, the places whose key is indexed at another place."""

    def bucket(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        out = [(p, places) for p, k, places in zip(rows["part"], rows["keys"], rows["places"]) if not k]
        asked = [(p, unpack(k, np.uint64, width), np.frombuffer(w, np.uint8), places) for p, k, w, places in zip(rows["part"], rows["keys"], rows["weights"], rows["places"]) if k]
        if asked:
            keys, weight = np.concatenate([a[1] for a in asked]), np.concatenate([a[2] for a in asked]).astype(np.int64)
            order, begins = _groups(keys)
            held = np.add.reduceat(weight[order], begins)
            hit = np.zeros(len(keys), bool)
            hit[order] = np.repeat(held, np.diff(np.append(begins, len(keys)))) > weight[order]
            hit &= weight < 2
            at = 0
            for p, k, _, places in asked:
                mine = hit[at: at + len(k)]
                at += len(k)
                if mine.any():
                    where = np.cumsum(unpack(places, np.uint32), dtype=np.uint32)[mine]
                    out.append((p, pack(np.diff(where, prepend=np.uint32(0)))))
        return pa.Table.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(MATCH_SCHEMA.types)], schema=MATCH_SCHEMA)

    return found.groupBy("bucket").applyInArrow(bucket, MATCHES)


def around(hits: np.ndarray, items: int, starts: np.ndarray, width: int, hit_width: int) -> np.ndarray:
    """Which windows of ``width`` items hold a whole hit, ``hit_width`` items long."""
    before = np.zeros(items + 1, np.int64)
    np.cumsum(np.bincount(hits, minlength=items), out=before[1:])
    return before[starts + width - hit_width + 1] > before[starts]


def between(places: np.ndarray, first: int, items: int) -> np.ndarray:
    """The places among ``items`` items from ``first`` on, counted from there."""
    a, b = np.searchsorted(places, [first, first + items])
    return places[a:b] - first


def matched_places(matches: pa.Table) -> np.ndarray:
    """All matched places of one part, ascending."""
    found = [np.cumsum(unpack(p, np.uint32), dtype=np.int64) for p in matches.column("places").to_pylist()]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
