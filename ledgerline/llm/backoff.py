"""Score texts with an n-gram language model held as a weighted backoff automaton.

A state is a word history seen in training.  An arc carries the smoothed probability of a
seen next word; where no arc fits, the failure arc leads to the next shorter history at the
cost of its backoff weight.  Smoothing adds ``strength`` pseudo-observations of the shorter
history's prediction, so the weights of a state always sum to one.

The automaton covers the whole corpus and is never gathered in one place.  Each slice of
documents asks for the counts of the n-grams that it holds, buckets of n-grams sum and answer
them, and the slice walks its own part of the automaton.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import exchange
from ledgerline.llm.textbytes import RunningHash, Words, slices, text_bytes
from ledgerline.session import materialize

KEY_BYTES = 7
START, END = np.uint64(0x5BD1E995A3C59AC2), np.uint64(0xC2B2AE3D27D4EB4F)  # the end is a token, the start is not
WORD_BIT = np.uint64(1)  # marks the keys of tokens

REQUESTS = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("slice", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
ANSWERS = pa.schema([("part", pa.int32()), ("slice", pa.int32()), ("bucket", pa.int32()), ("totals", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64())])


class Slice:
    """N-gram keys of consecutive texts: ``levels[k]`` holds k earlier tokens and the token itself."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, order: int, buckets: int):
        words = Words(data, offsets)
        counts = np.diff(words.offsets)
        self.begins = words.offsets[:-1] + 2 * np.arange(len(counts))
        self.sizes = counts + 2
        tokens = np.empty(self.sizes.sum(), np.uint64)
        inner = np.ones(len(tokens), bool)
        inner[self.begins] = inner[self.begins + counts + 1] = False
        tokens[inner] = words.hashes(lower=True) | WORD_BIT
        tokens[self.begins], tokens[self.begins + counts + 1] = START, END
        at = np.arange(len(tokens))
        self.age = at - np.repeat(self.begins, self.sizes)
        running = RunningHash(tokens)
        self.levels = [tokens] + [running.spans(at[self.age >= k] - k, at[self.age >= k] + 1) & ~WORD_BIT for k in range(1, order)]
        keys, self.which = np.unique(np.concatenate(self.levels), return_inverse=True)
        bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
        by = np.argsort(bucket, kind="stable")
        self.keys, self.bucket = keys[by], bucket[by]
        self.which = np.argsort(by)[self.which]
        self.cuts = np.concatenate([[0], np.flatnonzero(np.diff(self.bucket)) + 1, [len(keys)]])

    def requests(self, part: int, number: int, learn: np.ndarray) -> list[tuple]:
        learned = np.repeat(learn, self.sizes)
        counts = np.bincount(self.which, np.concatenate([learned[self.age >= k] for k in range(len(self.levels))]), len(self.keys)).astype(np.uint32)
        return [(int(self.bucket[a]), part, number, exchange.pack(self.keys[a:b], KEY_BYTES), exchange.pack(counts[a:b])) for a, b in zip(self.cuts[:-1], self.cuts[1:])]


def _slices(part: pa.Table, order: int, buckets: int):
    data, offsets = text_bytes(part.column("text"))
    for number, (a, b) in enumerate(slices(offsets)):
        yield number, a, b, Slice(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], order, buckets)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)


def _sum_counts(table: pa.Table) -> pa.Table:
    """Add up the counts of one bucket's n-grams over all slices, and answer each slice."""
    rows = table.to_pydict()
    keys = [exchange.unpack(k, np.uint64, KEY_BYTES) for k in rows["keys"]]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, np.concatenate([exchange.unpack(c, np.uint32) for c in rows["counts"]])).astype(np.uint64)
    words = totals[(distinct & WORD_BIT) > 0]
    known = [(int(words.sum()), int((words > 0).sum()))] + [(0, 0)] * (len(keys) - 1)
    ends = np.cumsum([len(k) for k in keys])
    return _table([(p, s, b, exchange.pack(totals[which[e - len(k): e]]), *n)
                   for p, s, b, k, e, n in zip(rows["part"], rows["slice"], rows["bucket"], keys, ends, known)], ANSWERS)


def walk(part: Slice, totals: np.ndarray, tokens: int, types: int, strength: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its count, its base log10 probability and that of the automaton.

    The state before a token is the longest seen history, so the levels are settled from the
    shortest up: an arc's weight where the n-gram was seen, else the failure arc's weight
    plus that of the shorter history.
    """
    counts = np.split(totals[part.which].astype(np.float64), np.cumsum([len(x) for x in part.levels])[:-1])
    chance = (counts[0] + 0.5) / (tokens + 0.5 * (types + 1))
    base = weight = np.log10(chance)
    history = counts[0]
    for k in range(1, len(counts)):
        here = np.flatnonzero(part.age >= k)
        full, seen = np.zeros(len(chance)), np.zeros(len(chance))
        full[here] = counts[k]
        seen[here] = history[here - 1]
        smoothed = (full + strength * chance) / (seen + strength)
        failure = np.log10(strength / (seen + strength))
        weight = np.where(full > 0, np.log10(smoothed), failure + weight)
        chance, history = smoothed, full
    return counts[0], base, weight


def score_texts(documents: DataFrame, held_out: Callable[[Column], Column], order: int = 2, strength: float = 300.0,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the texts not held out.

    ``held_out`` maps the id column to a boolean; null counts as not held out.  Tokens are the
    words with A-Z in lower case, and one end per text.  Returns one row per input row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (single tokens, half a count added) and score.  Null and empty texts hold only their end.
    Repeated rows and ids count and are scored one by one; other columns are ignored.
    """
    parts = exchange.part_count(documents, text_column)
    docs = exchange.deal(documents, id_column, text_column, parts).withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False)))

    def ask(table: pa.Table) -> pa.Table:
        table = exchange.in_order(table)
        learn, part = ~table.column("held_out").to_numpy().astype(bool), table.column("part")[0].as_py()
        return _table([r for n, a, b, x in _slices(table, order, parts) for r in x.requests(part, n, learn[a:b])], REQUESTS)

    answers = materialize(docs.groupBy("part").applyInArrow(ask, "bucket int, part int, slice int, keys binary, counts binary")
                          .groupBy("bucket").applyInArrow(_sum_counts, "part int, slice int, bucket int, totals binary, tokens bigint, types bigint"), "ngrams")
    tokens, types = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        table = exchange.in_order(table)
        found = found.sort_by([("slice", "ascending"), ("bucket", "ascending")])
        number, totals = found.column("slice").to_numpy(), found.column("totals").to_pylist()
        columns = [[], [], [], []]
        for n, _, _, part in _slices(table, order, parts):
            a, b = np.searchsorted(number, [n, n + 1])
            seen, base, weight = walk(part, np.concatenate([exchange.unpack(t, np.uint64) for t in totals[a:b]]), tokens, types, strength)
            real = part.age > 0
            for column, values in zip(columns, (real, real & (seen > 0), base * real, weight * real)):
                column.append(np.add.reduceat(values.astype(np.float64), part.begins))
        n_tokens, n_known, base, weight = (np.concatenate(c) if c else np.zeros(0) for c in columns)
        return pa.Table.from_arrays([table.column("doc_id"), table.column("held_out"), pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)),
                                     pa.array(np.full(len(base), tokens)), pa.array(base), pa.array(weight)],
                                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return docs.groupBy("part").cogroup(answers.drop("tokens", "types").groupBy("part")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
