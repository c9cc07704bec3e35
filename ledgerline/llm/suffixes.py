"""Remove byte strings that repeat anywhere in a corpus, by blockwise suffix comparison.

Two equal strings may begin at any two positions, yet some equal shift below the modulus of
a difference cover moves both onto cover positions.  So the suffixes at cover positions are
named first, by their next ``width - modulus + 1`` bytes.  A suffix can tie with another over
``width`` bytes only if it holds a cover suffix whose name occurs twice; only these suffixes
are dealt into buckets, and each bucket is sorted on its own, so memory is bounded by one
bucket.  Suffixes that stay tied over ``width`` bytes mark repeated strings.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import exchange
from ledgerline.llm.textbytes import BYTE_VALUES, RunningHash, covered, slices, text_bytes, window_starts

# Difference covers by modulus: every difference modulo the key is that of two members.
# A larger modulus has fewer names to exchange, but shorter ones, which more suffixes share.
COVERS = {
    7: (1, 2, 4),
    31: (1, 5, 11, 24, 25, 27),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
NAME_BYTES = 4  # names of cover suffixes only choose suffixes to compare, so short ones do

SUFFIX_BYTES = 7  # the bucket stands for the eighth


def _texts(part: pa.Table):
    data, offsets = text_bytes(part.column("text"))
    for a, b in slices(offsets):
        yield a, b, int(offsets[a]), data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]


def remove_repeated_bytes(documents: DataFrame, width: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every byte covered by a ``width``-byte string that also starts anywhere else.

    Texts are compared as UTF-8; matches lie within one document each, may overlap, and are
    judged on the input.  Returns one row per input row: doc_id, n_bytes, removed (the
    maximal removed runs as start and end) and kept, the remaining bytes.  Null texts count
    as empty.  Rows that repeat an id are separate documents, null ids are kept, and other
    columns are ignored.  ``width`` is at least 8.
    """
    modulus = max(m for m in COVERS if m < width)
    in_cover = np.isin(np.arange(modulus), COVERS[modulus])
    name = width - modulus + 1
    docs, parts = exchange.deal_copies_together(documents, id_column, text_column)
    buckets = math.ceil(parts / 4)  # places in fewer buckets lie closer together, and pack better

    def cover_names(table: pa.Table) -> pa.Table:
        out, part = [], table.column("part")[0].as_py()
        for _, _, before, data, offsets in _texts(exchange.in_order(table)):
            lengths = np.diff(offsets)
            within = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
            starts = np.flatnonzero(in_cover[within % modulus] & (within + name <= np.repeat(lengths, lengths)))
            out.append(exchange.entries(part, buckets, RunningHash(BYTE_VALUES[data]).spans(starts, starts + name), starts + before, width=NAME_BYTES))
        return pa.concat_tables(out)

    def open_suffixes(table: pa.Table, named: pa.Table) -> pa.Table:
        out, places = [exchange.ENTRY_SCHEMA.empty_table()], exchange.matched_places(named)
        if not len(places) or not table.num_rows:
            return out[0]
        part = table.column("part")[0].as_py()
        for _, _, before, data, offsets in _texts(exchange.in_order(table)):
            near = exchange.between(places, before, len(data))
            if len(near):
                starts = window_starts(offsets, width)
                starts = starts[exchange.around(near, len(data), starts, width, name)]
                out.append(exchange.entries(part, buckets, RunningHash(BYTE_VALUES[data]).spans(starts, starts + width), starts + before, width=SUFFIX_BYTES))
        return pa.concat_tables(out)

    def kept(table: pa.Table, repeats: pa.Table) -> pa.Table:
        places, rows = exchange.matched_places(repeats), []
        table = exchange.in_order(table)
        for a, b, before, data, offsets in _texts(table):
            lost = covered(len(data), exchange.between(places, before, len(data)), width)
            for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                mask, text = lost[first:last], data[first:last]
                if not mask.any():
                    rows.append((last - first, [], text.tobytes()))
                    continue
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
                rows.append((last - first, [{"start": s, "end": e} for s, e in edges.tolist()], text[~mask].tobytes()))
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
        return pa.Table.from_arrays([table.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_bytes", "removed", "kept"])

    id_type = documents.schema[id_column].dataType.simpleString()
    named = exchange.match(docs.groupBy("part").applyInArrow(cover_names, exchange.ENTRIES), NAME_BYTES)
    suffixes = docs.groupBy("part").cogroup(named.groupBy("part")).applyInArrow(open_suffixes, exchange.ENTRIES)
    repeats = exchange.match(suffixes, SUFFIX_BYTES)
    return docs.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(
        kept, f"doc_id {id_type}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
