"""Remove word passages that repeat anywhere in a corpus, found through fixed-block anchors.

Every document is cut into blocks of ``(width + 1) // 2`` words.  Any window of ``width``
words holds one whole block, so a passage repeated elsewhere has, in each copy, a rolling
window equal to a block of the other copy.  The blocks form the index, every rolling window
probes it, and hits are extended: all windows around a hit are compared over their full
width, and overlapping repeats join into maximal runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.llm import exchange
from ledgerline.llm.textbytes import RunningHash, Words, covered, slices, text_bytes, window_starts

ANCHOR_BYTES = 5  # an anchor only proposes places, so short keys do


def _spans(offsets: np.ndarray, width: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = window_starts(offsets, width)
    return starts, RunningHash(hashes).spans(starts, starts + width)


def _words(part: pa.Table):
    """Words of a part, slice by slice, with the number of words in the slices before."""
    data, offsets = text_bytes(part.column("text"))
    before = 0
    for a, b in slices(offsets):
        words = Words(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
        yield a, b, before, words
        before += len(words.starts)


def remove_repeats(documents: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """Drop every word covered by a ``width``-word window that also starts anywhere else.

    Windows are judged on the input, in the same document as well as in others.  Returns one
    row per input row: doc_id, n_words, n_removed and kept_text, the kept words joined
    by single spaces; a text that loses nothing is returned as it was, null as null.  Texts without words count as empty.  Rows that repeat an id are separate
    documents, and null ids are kept.  Columns named in ``carried`` are returned as a struct of
    that name; all others are ignored.
    """
    block = (width + 1) // 2
    parts = exchange.part_count(documents, text_column)
    docs = exchange.deal(documents, id_column, text_column, parts, carried)

    def anchors(table: pa.Table) -> pa.Table:
        out, part = [], table.column("part")[0].as_py()
        for _, _, before, words in _words(exchange.in_order(table)):
            starts, keys = _spans(words.offsets, block, words.hashes())
            of = np.searchsorted(words.offsets, starts, "right") - 1
            out.append(exchange.entries(part, parts, keys, starts + before, (starts - words.offsets[of]) % block == 0, ANCHOR_BYTES))
        return pa.concat_tables(out)

    def extensions(table: pa.Table, hits: pa.Table) -> pa.Table:
        out, places = [exchange.ENTRY_SCHEMA.empty_table()], exchange.matched_places(hits)
        if not len(places) or not table.num_rows:
            return out[0]
        part = table.column("part")[0].as_py()
        for _, _, before, words in _words(exchange.in_order(table)):
            near = exchange.between(places, before, len(words.starts))
            if len(near):
                starts, keys = _spans(words.offsets, width, words.hashes())
                open_ = exchange.around(near, len(words.starts), starts, width, block)
                out.append(exchange.entries(part, parts, keys[open_], starts[open_] + before))
        return pa.concat_tables(out)

    def kept(table: pa.Table, repeats: pa.Table) -> pa.Table:
        places, rows = exchange.matched_places(repeats), []
        table = exchange.in_order(table)
        texts = table.column("text")
        for a, b, before, words in _words(table):
            keep = ~covered(len(words.starts), exchange.between(places, before, len(words.starts)), width)
            kept_before = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            for i, n, left, first, last in zip(range(a, b), np.diff(words.offsets).tolist(), np.diff(kept_before).tolist(), words.offsets[:-1], words.offsets[1:]):
                text = texts[i].as_py()
                if left < n:
                    text = b" ".join(compress(text.encode().split(), keep[first:last].tolist())).decode()
                rows.append((n, n - left, text))
        columns = zip(*rows) if rows else ([], [], [])
        out = pa.Table.from_arrays([table.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                                   ["doc_id", "n_words", "n_removed", "kept_text"])
        return out.append_column("carried", table.column("carried")) if carried else out

    schema = StructType([StructField("doc_id", documents.schema[id_column].dataType), StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    if carried:
        schema = schema.add(docs.schema["carried"])
    hits = exchange.match(docs.groupBy("part").applyInArrow(anchors, exchange.ENTRIES), ANCHOR_BYTES)
    found = docs.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(extensions, exchange.ENTRIES)
    repeats = exchange.match(found)
    return docs.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(kept, schema)
