"""Approximate nearest neighbours by cosine, with NN-descent and greedy graph search.

The neighbours of a vector's neighbours are likely its own.  So a graph that links every
vector to its nearest ones so far is improved by comparing, round after round, the neighbours
that meet at each vector.  A query then walks the finished graph from its own place towards
ever nearer vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

GRAPH = "node bigint, unit binary, block int, neighbours array<bigint>, nearness array<float>, fresh array<boolean>, waiting array<boolean>"
# fresh: the neighbour has yet to meet the node's others; waiting: the node has yet to meet the neighbour's others
LINKS = "node bigint, neighbour bigint, nearness float"
_LINKS = pa.schema([("node", pa.int64()), ("neighbour", pa.int64()), ("nearness", pa.float32())])


def _lists(column: pa.ChunkedArray | pa.ListArray) -> pa.ListArray:
    if isinstance(column, pa.ListArray):
        return column
    column = column.combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = _lists(column)
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _pack(deals: int):
    """Vectors as one signed byte per component, and a bucket for each random rotation.

    The bucket is the axis nearest to the rotated vector, so near vectors often share one.
    Bytes serve to build the graph; searches score the original vectors.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                units = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
                codes = np.rint(units * 127).astype(np.int8)
                buckets = np.empty((deals, len(units)), np.int32)
                for deal in range(deals):
                    turned = units @ np.random.default_rng(deal).standard_normal((units.shape[1], units.shape[1]), dtype=np.float32)
                    axis = np.abs(turned).argmax(axis=1)
                    buckets[deal] = 2 * axis + (turned[np.arange(len(units)), axis] > 0)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(buckets.T), pa.list_(pa.int32()))], ["node", "unit", "buckets"])

    return pack


def _units(column: pa.ChunkedArray) -> np.ndarray:
    codes = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    return codes / np.linalg.norm(codes, axis=1, keepdims=True)


def _nearest_in_block(links: int):
    """Link each vector of a block to its nearest ones there: a start for the graph."""

    def search(table: pa.Table) -> pa.Table:
        nodes, units = table.column("node").to_numpy(), _units(table.column("unit"))
        found = []
        for at in range(0, len(nodes), 1024):
            near = units[at: at + 1024] @ units.T
            near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
            k = min(links, len(nodes) - 1)
            if k:
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                found.append((np.repeat(nodes[at: at + 1024], k), nodes[best].ravel(), np.take_along_axis(near, best, 1).ravel()))
        if not found:
            return _LINKS.empty_table()
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_LINKS)

    return search


def _compare_meeting(most: int):
    """Compare the neighbours that meet at each vector, and keep what improves on their links.

    Pairs of links that were both compared in an earlier round are left out.  A waiting link
    that took part comes back without a nearness (NaN).
    """

    def compare(table: pa.Table) -> pa.Table:
        at = table.column("at").to_numpy()
        order = np.argsort(at, kind="stable")
        at, nodes = at[order], table.column("node").to_numpy()[order]
        worst, fresh = table.column("worst").to_numpy()[order], table.column("fresh").to_numpy().astype(bool)[order]
        units = _units(table.column("unit"))[order]
        came = table.column("came").to_numpy().astype(bool)[order]
        begins = np.flatnonzero(np.diff(at, prepend=at[0] - 1))
        found = [(nodes[came], at[came], np.full(came.sum(), np.nan, np.float32))]
        for a, b in zip(begins, np.append(begins[1:], len(at))):
            near = units[a:b] @ units[a:b].T
            better = (near > worst[a:b, None]) & (nodes[a:b, None] != nodes[None, a:b]) & (fresh[a:b, None] | fresh[None, a:b])
            if b - a > most:  # the best few of many
                better &= near >= -np.partition(np.where(better, -near, np.inf), most - 1, axis=1)[:, most - 1: most]
            x, y = np.nonzero(better)
            found.append((nodes[a:b][x], nodes[a:b][y], near[x, y]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_LINKS)

    return compare


def _keep_nearest(links: int):
    """Merge new links into a block of the graph."""

    def merge(graph: pa.Table, new: pa.Table) -> pa.Table:
        if not graph.num_rows:
            return graph
        order = np.argsort(graph.column("node").to_numpy())
        graph = graph.take(pa.array(order))
        nodes, old = graph.column("node").to_numpy(), _lists(graph.column("neighbours"))
        row = np.concatenate([np.repeat(np.arange(len(nodes)), old.value_lengths().to_numpy()), np.searchsorted(nodes, new.column("node").to_numpy())])
        to = np.concatenate([old.flatten().to_numpy(), new.column("neighbour").to_numpy()])
        near = np.concatenate([_lists(graph.column("nearness")).flatten().to_numpy(), new.column("nearness").to_numpy()]).astype(np.float32)
        fresh = np.arange(len(row)) >= len(row) - new.num_rows
        met = np.isnan(near)
        waiting = np.concatenate([_lists(graph.column("waiting")).flatten().to_numpy(zero_copy_only=False).astype(bool), np.ones(new.num_rows, bool)])
        by = np.lexsort((met, fresh, to, row))  # an old link stays in place of a new one to the same vector
        first = np.ones(len(by), bool)
        first[1:] = (row[by][1:] != row[by][:-1]) | (to[by][1:] != to[by][:-1])
        if len(by):
            waiting[by[first]] &= ~np.logical_or.reduceat(met[by], np.flatnonzero(first))
        by = by[first]
        by = by[np.lexsort((to[by], -near[by], row[by]))]
        begins = np.searchsorted(row[by], np.arange(len(nodes) + 1))
        by = by[np.arange(len(by)) - begins[row[by]] < links]
        offsets = pa.array(np.searchsorted(row[by], np.arange(len(nodes) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values[by])) for values in (to, near, fresh, waiting)]
        return pa.Table.from_arrays([*(graph.column(c) for c in ("node", "unit", "block")), *lists], ["node", "unit", "block", "neighbours", "nearness", "fresh", "waiting"])

    return merge


def build_graph(points: DataFrame, links: int = 24, still: float = 0.01, deals: int = 20, block_rows: int = 1024) -> DataFrame:
    """Neighbour graph of (node, vector), where nodes are distinct and no vector is zero.

    The graph starts from the nearest vectors in shared buckets of ``deals`` random rotations;
    large buckets are cut at random.  All vectors are also dealt once into random blocks, so
    none stays without links and a small table is compared as a whole.  Then neighbours are compared, round after round, until a
    round changes no more than the share ``still`` of all links.
    """
    packed = materialize(points.mapInArrow(_pack(deals), "node bigint, unit binary, buckets array<int>"), "packed")
    count, axes = packed.agg(F.count("*"), F.coalesce(F.max(F.octet_length("unit")), F.lit(1))).first()
    blocks, cuts = max(1, math.ceil(count / block_rows)), max(1, math.ceil(count / (axes * block_rows)))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    start = packed.withColumn("block", block)
    empty = {"neighbours": "array<bigint>", "nearness": "array<float>", "fresh": "array<boolean>", "waiting": "array<boolean>"}
    graph = start.select("node", "unit", "block", *(F.array().cast(t).alias(c) for c, t in empty.items()))
    dealt = packed.select("node", "unit", F.posexplode("buckets").alias("deal", "bucket")).withColumn("cut", F.pmod(F.xxhash64("node", "deal"), F.lit(cuts)))
    mixed = packed.select("node", "unit", F.lit(-1).alias("deal"), F.lit(0).alias("bucket"), F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(blocks)).alias("cut"))
    new = dealt.unionByName(mixed).groupBy("deal", "bucket", "cut").applyInArrow(_nearest_in_block(links // 3), LINKS)
    for step in itertools.count():
        graph = materialize(graph.groupBy("block").cogroup(new.withColumn("block", block).groupBy("block")).applyInArrow(_keep_nearest(links), GRAPH), "graph")
        changed, held = graph.agg(F.coalesce(F.sum(F.size(F.filter("fresh", lambda x: x))), F.lit(0)), F.coalesce(F.sum(F.size("fresh")), F.lit(0))).first()
        if changed <= still * held:
            return graph
        both = graph.select(F.col("node").alias("at"), F.explode(F.arrays_zip("neighbours", "fresh", "waiting")).alias("link"))
        outgoing = both.select("at", F.col("link.neighbours").alias("node"), F.col("link.fresh").alias("fresh"), F.lit(False).alias("came"))
        # of those that point to a vector, as many as it points to itself; the others wait for a later round
        chosen = Window.partitionBy("at").orderBy(F.desc("fresh"), F.xxhash64("node", F.lit(step)))
        incoming = both.select(F.col("link.neighbours").alias("at"), F.col("at").alias("node"), F.col("link.waiting").alias("fresh"), F.col("link.waiting").alias("came")).withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= links)
        meeting = outgoing.unionByName(incoming.drop("place")).groupBy("at", "node").agg(F.max("fresh").alias("fresh"), F.max("came").alias("came"))
        worst = F.when(F.size("nearness") >= links, F.element_at("nearness", -1)).otherwise(F.lit(-2.0)).cast("float")
        meeting = meeting.join(graph.select("node", "unit", worst.alias("worst")), "node")
        new = meeting.withColumn("block", F.pmod(F.xxhash64("at"), F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(_compare_meeting(6), LINKS)


def _cosines(table: pa.Table) -> pa.Table:
    """Exact cosine, in double precision, of each pair of original vectors."""
    a, b = _matrix(table.column("vector")).astype(np.float64), _matrix(table.column("other")).astype(np.float64)
    near = np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))
    return pa.Table.from_arrays([table.column("query"), table.column("node"), pa.array(near)], ["query", "node", "score"])


def _scored(pairs: DataFrame, asked: DataFrame, vectors: DataFrame) -> DataFrame:
    """Score pairs (query, node)."""
    joined = pairs.join(asked, "query").join(vectors.select("node", F.col("vector").alias("other")), "node")
    return joined.mapInArrow(lambda batches: (b for batch in batches for b in _cosines(pa.Table.from_batches([batch])).combine_chunks().to_batches()), "query bigint, node bigint, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, beam: int = 40, links: int = 24, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query row, by cosine, among all other rows.

    Returns query_id, rank (from 1), vec_id and score, ties to smaller ids.  Rows whose id or
    vector is null, or whose vector is zero, empty or holds null or non-finite components,
    take no part; nor do vectors of another length than most.  A row that repeats an id counts
    once, with its least vector.  ``is_query`` refers to columns of ``vectors``.

    Equal vectors form one node of the graph, so copies neither crowd its links nor cost
    comparisons.  A search ends when the links of its ``beam`` nearest nodes are all followed.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & value.isNotNull()).where(finite & F.exists(value, lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (size["size"] if size else 0))
    leads = rows.groupBy("vector").agg(F.min("id").alias("node"))
    rows = materialize(rows.join(leads, "vector"), "vectors")
    points = rows.where("id = node").select("node", "vector")
    graph = build_graph(points, links).select("node", "neighbours")

    asked = materialize(rows.where("asks").groupBy("node").agg(F.first("vector").alias("vector")).withColumnRenamed("node", "query"), "queries")
    found = _scored(asked.select("query", F.col("query").alias("node")), asked, points).withColumn("followed", F.lit(False))
    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    while True:
        found = materialize(found.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= beam + 1).drop("place"), "found")
        if found.where("not followed").isEmpty():
            break
        ahead = found.where("not followed").join(graph, "node").select("query", F.explode("neighbours").alias("node")).distinct()
        ahead = ahead.join(found.select("query", "node"), ["query", "node"], "left_anti")
        found = found.withColumn("followed", F.lit(True)).unionByName(_scored(ahead, asked, points).withColumn("followed", F.lit(False)))

    copy = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    copies = rows.select("node", "id").withColumn("copy", copy).where(F.col("copy") <= k + 1).select("node", F.col("id").alias("vec_id"))
    queries = rows.where("asks").select(F.col("node").alias("query"), F.col("id").alias("query_id"))
    best = found.join(copies, "node").withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.join(best, "query").where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
