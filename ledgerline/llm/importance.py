"""Draw the documents that most resemble a target collection, by hashed word features.

A bucket of features gains weight when it is more common in the target than in the corpus;
a document's weight is the sum over its features, and random noise from a hash of its id
turns the highest sums into a weighted sample without replacement.  Features are hashed with
CRC-32: the distinct ones of a batch are grouped by length into byte matrices, all checksums
of a matrix are updated column by column, and the buckets are scattered back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.textbytes import LOWER, slices, text_bytes
from ledgerline.session import materialize

IN_WORD = np.zeros(256, bool)  # digits, letters and everything beyond ASCII
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _crc_table() -> np.ndarray:
    """Checksum step of every byte value, for the reflected polynomial of CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


CRC_TABLE = _crc_table()


def crc_matrix(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a byte matrix, one column at a time."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in rows.T:
        crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
    return ~crc


def crc_values(values: pa.LargeBinaryArray) -> np.ndarray:
    """CRC-32 of every value, equal lengths together."""
    data, offsets = text_bytes(values)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    out = np.zeros(len(values), np.uint32)
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(group):
            for some in np.array_split(group, len(group) * int(lengths[group[0]]) // (1 << 24) + 1):  # matrices of 16 MB at most
                out[some] = crc_matrix(data[offsets[some][:, None] + np.arange(lengths[group[0]])])
    return out


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The byte runs of ``data`` between starts and ends, as one array of values."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    taken = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])])


def feature_buckets(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the text of each run and its bucket."""
    data = LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)  # a word never goes on into the next text
    cut[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    text = np.searchsorted(offsets, starts, "right") - 1
    spaced = np.zeros(int((ends - starts + 1).sum()), np.uint8) + np.uint8(0x20)  # all words, one space after each
    spaced_ends = np.cumsum(ends - starts + 1) - 1
    spaced_starts = spaced_ends - (ends - starts)
    lengths = ends - starts
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    spaced[np.repeat(spaced_starts, lengths) + within] = data[np.repeat(starts, lengths) + within]
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[: max(len(text) - n + 1, 0)] == text[n - 1:])
        distinct = _runs(spaced, spaced_starts[first], spaced_ends[first + n - 1]).dictionary_encode()
        bucket = crc_values(distinct.dictionary) % np.uint32(buckets)
        yield text[first], bucket[distinct.indices.to_numpy()].astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Texts of about 2 MB at a time, as bytes with offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in slices(offsets):
            yield batch.slice(a, b - a), data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text_column: str = "text") -> DataFrame:
    """How many features of all texts fall into each bucket that holds any: bucket, n."""

    def count(batches):
        held = np.zeros(buckets, np.int64)
        for _, data, offsets in _texts(batches):
            for _, bucket in feature_buckets(data, offsets, longest, buckets):
                held += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["bucket", "n"])

    found = texts.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of every bucket: 1000 times the log of its share in the target over that in the corpus.

    Both frames are counts by bucket; every bucket counts one feature more than it holds.
    """
    counts = corpus.withColumnRenamed("n", "s").join(target.withColumnRenamed("n", "t"), "bucket", "full").fillna(0)
    out, held = np.zeros(buckets, np.int64), counts.toPandas()  # at most one row a bucket
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[held.bucket], t[held.bucket] = held.s, held.t
    out[:] = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))))
    return out


def noise(id_column: str, seed: int) -> Column:
    """Gumbel noise, times 1000, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Features are all runs of 1 to ``longest`` words; words are runs of digits, letters and
    characters beyond ASCII, with A-Z lower-cased.  Of the documents with at least
    ``min_words`` words, ``percent`` are drawn: those with the highest weight plus noise, ties
    to the smaller id, null first.  Returns one row per input row: doc_id, n_words, n_features,
    weight, score and rank, which counts the drawn ones from 1 and is null for all others.  A
    null or empty text has no features and weighs 0; repeated rows are documents of their own;
    an empty target makes rare features weigh more.  Other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets, text_column), buckets)

    def weigh(batches):
        for rows, data, offsets in _texts(batches):
            words, features, weight = None, np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
            for text, bucket in feature_buckets(data, offsets, longest, buckets):
                ends = np.searchsorted(text, np.arange(rows.num_rows + 1))
                features += np.diff(ends)
                weight += np.diff(np.concatenate([[0], np.cumsum(gains[bucket])])[ends])
                words = np.diff(ends) if words is None else words
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    schema = StructType([docs.schema["doc_id"], *(StructField(n, LongType()) for n in ("n_words", "n_features", "weight"))])
    weighed = docs.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise("doc_id", seed))
    return rank_highest(materialize(weighed, "document-weights"), F.col("n_words") >= min_words, percent)


def rank_highest(weighed: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Rank the ``percent`` of eligible rows with the highest scores, without one task that sees all.

    Rows are sorted in ranges; a row's rank is its place in its range plus the rows before it.
    """
    order = [F.coalesce(eligible, F.lit(False)).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    placed = weighed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, "ranked-documents")  # the place holds the range in its upper bits, the row in the lower 33
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if(eligible).alias("eligible"))
    before = sizes.select("part", F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                          F.floor(F.sum("eligible").over(Window.partitionBy()) * percent / 100).alias("drawn"))  # one row a range
    rank = F.col("before") + row + 1
    return (placed.withColumn("part", part).join(F.broadcast(before), "part")
            .withColumn("rank", F.when(rank <= F.col("drawn"), rank)).drop("place", "part", "before", "drawn"))
