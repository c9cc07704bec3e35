"""Group near-duplicate documents by min-max hashing and exact comparison of shingle sets.

Each hash function keeps both its least and its greatest value over a document's shingles,
so half as many functions are evaluated for a signature of the same length.  Documents that
agree on a band of the signature become candidates; links are then confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.graph import components
from ledgerline.llm.textbytes import RunningHash, Words, mix, slices, text_bytes
from ledgerline.session import materialize

FUNCTIONS = 64  # each gives two signature values
BAND_ROWS = 5  # with 25 bands, a pair at similarity 0.8 is missed once in 20,000 times
MULTIPLIERS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
BLOCK_SHINGLES = 2_000_000


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending per text, and each text's offset.

    A text of fewer than ``width`` words has its whole sequence as its only shingle.
    """
    counts = np.diff(words.offsets)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(per_text) - per_text
    starts = words.offsets[:-1][text] + np.arange(len(text)) - first[text]
    keys = RunningHash(words.hashes(lower=True)).spans(starts, starts + np.minimum(counts, width)[text])
    order = np.argsort(keys)
    order = order[np.argsort(text[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(counts)))]).astype(np.int64)


def _sets(column: pa.Array, width: int):
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        yield a, b, *shingle_sets(Words(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]), width)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per row of (doc_id, text): n_shingles, a 128-bit digest of the set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, keys, offsets in _sets(batch.column("text"), width):
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                digest = np.zeros((2, b - a), np.int64)
                bands = np.zeros((len(filled), 2 * FUNCTIONS // BAND_ROWS), np.uint64)
                if len(filled):
                    begins = offsets[:-1][filled]
                    digest[0, filled] = np.add.reduceat(keys, begins).view(np.int64)
                    digest[1, filled] = np.add.reduceat(mix(keys + np.uint64(1)), begins).view(np.int64)
                    values = np.empty((2 * FUNCTIONS, len(filled)), np.uint64)
                    for k, multiplier in enumerate(MULTIPLIERS):
                        hashed = keys * multiplier
                        values[k] = np.minimum.reduceat(hashed, begins)
                        values[k + FUNCTIONS] = np.maximum.reduceat(hashed, begins)
                    for band in range(bands.shape[1]):
                        key = np.full(len(filled), band, np.uint64)
                        for row in values[band * BAND_ROWS: (band + 1) * BAND_ROWS]:
                            key = mix(key + row)
                        bands[:, band] = key
                lengths = np.where(sizes > 0, bands.shape[1], 0)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(sizes), pa.array(digest[0]), pa.array(digest[1]), lists],
                                                 ["doc_id", "n_shingles", "digest", "check", "bands"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"doc_id {id_type}, n_shingles bigint, digest bigint, check bigint, bands array<bigint>")


def _links(width: int, percent: int, id_type: str):
    """Confirm links within one block of candidates: enough of them to connect its members."""

    def confirm(table: pa.Table) -> pa.Table:
        found, sets = [], [(keys[s:e]) for _, _, keys, offsets in _sets(table.column("text"), width) for s, e in zip(offsets[:-1], offsets[1:])]
        sizes = np.array([len(x) for x in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        group = np.arange(len(sets))
        for p in range(len(sets) - 1):
            if (group == group[p]).all():
                break
            if not sizes[p]:
                continue
            mine = np.zeros(ids.max() + 1, np.int64)
            mine[ids[offsets[p]: offsets[p + 1]]] = 1
            rest = np.concatenate([[0], np.cumsum(mine[ids[offsets[p + 1]:]])])
            shared = np.diff(rest[offsets[p + 1:] - offsets[p + 1]])
            linked = 100 * shared >= percent * (sizes[p] + sizes[p + 1:] - shared)
            linked &= (group[p + 1:] != group[p]) & (shared > 0)
            others, first = np.unique(group[p + 1:][linked], return_index=True)
            found += [(p, q) for q in (np.flatnonzero(linked)[first] + p + 1).tolist()]
            group[np.isin(group, others)] = group[p]
        names = table.column("doc_id")
        return pa.table({"a": names.take(pa.array([p for p, _ in found], pa.int64())), "b": names.take(pa.array([q for _, q in found], pa.int64()))})

    return confirm, f"a {id_type}, b {id_type}"


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of each document under links of at least ``percent`` % Jaccard similarity.

    Sets hold the distinct ``width``-word shingles of the text with A-Z in lower case.
    Returns one row per input row: doc_id, n_shingles, component_id (the least id reachable)
    and kept (the id leads its component).  Texts that are null or have no words link with
    nothing.  Rows that repeat an id are versions of one document and share a component;
    rows with a null id link with nothing and are kept with a null component.

    Equal sets are merged first, so a group of copies costs one comparison.  A large group of
    candidates is cut into blocks and compared block against block, which bounds every task.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = materialize(signatures(docs, width), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    sets = known.groupBy("digest", "check").agg(F.min("doc_id").alias("lead"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n_shingles"))
    sets = materialize(sets, "sets")
    banded = sets.select("lead", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("lead").alias("pivot"), F.max("lead").alias("last")).where("pivot <> last").select("band", "pivot")
    groups = materialize(components(banded.join(pivots, "band").select("lead", "pivot").distinct(), "lead", "pivot"), "candidates")

    members = groups.join(sets.select(F.col("lead").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.select("node", "component").distinct().join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = members.select("node", "component", "blocks", "block", other).where("blocks = 1 or block <> other").select(
        F.col("node").alias("doc_id"), "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    confirm, schema = _links(width, percent, docs.schema["doc_id"].dataType.simpleString())
    links = docs.join(tiles, "doc_id").groupBy("component", "low", "high").applyInArrow(confirm, schema)

    # Only the leads of equal sets are linked; their copies, however many, look the component up.
    led = signed.join(sets.select("digest", "check", "lead"), ["digest", "check"], "left").withColumn("lead", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("lead")))
    led = materialize(led.select("doc_id", "n_shingles", "lead"), "leads")
    versions = led.where("lead is not null").groupBy("doc_id").agg(F.min("lead").alias("first"), F.max("lead").alias("last")).where("first <> last")  # ids given to several texts
    bridges = led.join(versions, "doc_id").where("lead <> first").select(F.col("lead").alias("a"), F.col("first").alias("b")).distinct()
    found = components(links.unionByName(bridges), "a", "b").withColumnRenamed("node", "lead")
    component = F.coalesce("component", "lead", "doc_id")
    return led.join(found, "lead", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
