"""The trie of conversation beginnings: which conversations share their first turns.

Conversations become sequences of turn ids and are dealt into ranges of that order, so a
beginning lies in one range unless it is cut by an edge.  A task lays its sequences out as
padded matrices, some columns at a time, sorts the rows with ``lexsort`` and marks where a
column or one before it changes: there a node starts, and ``reduceat`` sums up every depth.
Only beginnings of the first and last sequence of a range can go on in another; these few
nodes are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import WORD
from ledgerline.session import materialize

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"key binary, parent_key binary, {NODE}, words long, first_end long"
NODE_NAMES = [c.split()[0] for c in NODE.split(", ")]
PART_NAMES = [c.split()[0] for c in PART.split(", ")]


def sequences(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Each conversation's turn ids (128-bit hashes of role and text) and word counts, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.xxhash64(role, text).alias("hi"), F.xxhash64(F.lit(1), role, text).alias("lo"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("held"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    held = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("held")).alias("held"))
    return held.select("conv_id", F.transform("held", lambda t: F.struct(t["hi"].alias("hi"), t["lo"].alias("lo"))).alias("ids"), F.col("held.words").alias("words"))


def _codes(hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
    """Small numbers in the order of the ids."""
    order = np.lexsort((lo, hi))
    new = np.ones(len(hi), bool)
    new[1:] = (hi[order][1:] != hi[order][:-1]) | (lo[order][1:] != lo[order][:-1])
    out = np.zeros(len(hi), np.int32)
    out[order] = np.cumsum(new) - 1
    return out


class RangeTrie:
    """All nodes of one range of sequences, numbered by depth and then in their order.

    ``edge`` marks nodes that may have members in other ranges.  For these, sums over the
    subtree leave out what other edge nodes add.
    """

    def __init__(self, conv: np.ndarray, offsets: np.ndarray, codes: np.ndarray, words: np.ndarray, columns: int = 32):
        lengths = np.diff(offsets)
        node = np.zeros(len(conv), np.int64)  # deepest node of each conversation so far
        held = {"parent": [[-1]], "depth": [[0]], "conv_id": [[conv.min()]], "n_convs": [[len(conv)]], "words": [[0]], "last": [[-1]], "edge": [[True]]}
        count, first, last = 1, not (lengths == 0).any(), True
        rows = np.flatnonzero(lengths)
        for left in range(0, int(lengths.max()), columns):
            rows = rows[lengths[rows] > left]
            width = min(columns, int(lengths[rows].max()) - left)
            place = offsets[rows][:, None] + left + np.arange(width)
            inside = left + np.arange(width) < lengths[rows][:, None]
            ids = np.where(inside, codes[np.minimum(place, len(codes) - 1)], -1)
            order = np.lexsort((*ids.T[::-1], node[rows]))
            rows, ids, place, inside = rows[order], ids[order], place[order], inside[order]
            changed = np.ones(ids.shape, bool)
            changed[1:] = ids[1:] != ids[:-1]
            changed[1:, 0] |= node[rows][1:] != node[rows][:-1]
            np.logical_or.accumulate(changed, axis=1, out=changed)
            for j in range(width):
                some = np.flatnonzero(inside[:, j])
                starts = np.flatnonzero(changed[some, j])
                mine, leads = rows[some], some[starts]
                parents, edge = node[mine[starts]], np.zeros(len(starts), bool)
                # The path of the last sequence goes on while its node has children, that of the
                # first until a sequence ends; each is outermost at its depth.
                last = last and parents[-1] == count - 1
                edge[0], edge[-1] = first, edge[-1] or last or first and len(starts) == 1
                node[mine] = count + np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(some))))
                first = first and not (lengths[mine[node[mine] == count]] == left + j + 1).any()
                new = (parents, np.full(len(starts), left + j + 1), np.minimum.reduceat(conv[mine], starts), np.add.reduceat(np.ones(len(mine), np.int64), starts),
                       words[place[leads, j]], place[leads, j], edge)
                for name, values in zip(held, new):
                    held[name].append(values)
                count += len(starts)
        self.parent, self.depth, self.conv_id, self.n_convs, self.words, self.last, self.edge = (np.concatenate(v) for v in held.values())
        self.end = node
        self.n_children = np.bincount(self.parent[1:][~self.edge[1:]], minlength=count)
        self.n_leaves = ((self.n_children == 0) & ~self.edge).astype(np.int64)
        self.saved_tokens = np.where(self.edge, 0, (self.n_convs - 1) * self.words)
        bounds = np.searchsorted(self.depth, np.arange(self.depth[-1] + 2))
        for a, b in zip(bounds[-2:0:-1], bounds[:0:-1]):
            inner = np.arange(a, b)[~self.edge[a:b]]
            for sums in (self.n_leaves, self.saved_tokens):
                np.add.at(sums, self.parent[inner], sums[inner])


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range.  Those that may have members elsewhere carry a key, which
    stands for their turns, and the ids of conversations that end there."""
    table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    conv, ids, words = (table.column(c).combine_chunks() for c in ("conv_id", "ids", "words"))
    ids, words = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (ids, words))
    conv, pairs = conv.to_numpy(zero_copy_only=False), ids.flatten()
    hi, lo = (pairs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    trie = RangeTrie(conv, offsets, _codes(hi, lo), words.flatten().to_numpy(zero_copy_only=False).astype(np.int64))

    keys: dict[int, bytes] = {-1: None}
    for node in np.flatnonzero(trie.edge).tolist():
        turn = b"" if node == 0 else np.array([hi[trie.last[node]], lo[trie.last[node]]]).tobytes()
        keys[node] = hashlib.blake2b((keys[int(trie.parent[node])] or b"") + turn, digest_size=16).digest()
    order = np.lexsort((conv, trie.end))
    cuts = np.flatnonzero(np.diff(trie.end[order])) + 1
    ends, first_end = [hashlib.sha256().hexdigest()] * len(trie.depth), [None] * len(trie.depth)
    for node in keys:
        ends[node] = None
    for members in np.split(order, cuts):
        node, joined = int(trie.end[members[0]]), ",".join(map(str, conv[members].tolist()))
        ends[node], first_end[node] = (joined, int(conv[members[0]])) if node in keys else (hashlib.sha256(joined.encode()).hexdigest(), None)
    inner = [None if p in keys else c for p, c in zip(trie.parent.tolist(), trie.conv_id[trie.parent].tolist())]
    columns = ([keys.get(n) for n in range(len(ends))], [keys.get(p) for p in trie.parent.tolist()], trie.conv_id, trie.depth, inner, trie.n_convs,
               trie.n_children, trie.n_leaves, trie.saved_tokens, ends, trie.words, first_end)
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.int64(), pa.int64()]
    for batch in pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], PART_NAMES).to_batches(100_000):
        yield batch


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per key over its pieces, which come in order."""
    pieces = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for key, held in groupby(pieces, key=lambda r: r[0]):
        digest, joint = hashlib.sha256(), b""
        for _, ends in held:
            if ends is not None:
                digest.update(joint + ends.encode())
                joint = b","
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _join_edges(table: pa.Table) -> pa.Table:
    """Sums over the subtrees of the edge nodes, deepest first."""
    nodes = {n["key"]: n for n in table.sort_by([("depth", "descending")]).to_pylist()}
    for node in nodes.values():
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        parent = nodes.get(node["parent_key"])
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = parent["conv_id"]
    return pa.Table.from_pylist(list(nodes.values()), table.schema)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, range_turns: int = 2_000_000) -> DataFrame:
    """Every distinct beginning of a conversation, with who shares it and what sharing saves.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by turn,
    null first, equal ones by a hash.  A null role or text is empty; rows without a conv_id
    are left out; repeated rows are turns of their own; other columns are ignored.
    Conversations of ``members`` (conv_id) without turns belong to the root.  One row per
    node: conv_id (its smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (words that need not
    be stored again, over its subtree) and ends_sha256, over the ids of the conversations that
    end there.  Without conversations there is no node.

    A range holds about ``range_turns`` turns, fewer on small tables.  One conversation's turn
    ids (20 bytes a turn) must fit into a task.  Nodes at the edges of ranges, two paths a
    range, meet in one group.
    """
    found = materialize(sequences(turns, members), "turn-sequences")
    total = found.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranges = max(1, total // range_turns, min(total // 20_000, 1000))
    parts = materialize(found.repartitionByRange(ranges, "ids", "conv_id").mapInArrow(_range_nodes, PART), "range-nodes")
    edges = parts.where("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = edges.groupBy("key", "parent_key", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums, F.lit(None).cast("long").alias("parent_conv_id"))
    joined = materialize(merged.groupBy().applyInArrow(_join_edges, merged.schema), "edge-nodes")
    ends = edges.select("key", "ends_sha256", "first_end").repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends_sha256")
    whole = joined.join(ends.mapInArrow(_hash_ends, "key binary, ends_sha256 string"), "key").select(NODE_NAMES)
    above = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = parts.where("key is null").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return inner.select(NODE_NAMES).unionByName(whole)
