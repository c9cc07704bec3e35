"""Exact top-k search by inner product with score bounds (MaxScore).

A vector is a document whose terms are its dimensions with their signs: the posting list of a
term names the rows of a shard with a component of that sign.  Only terms whose sign agrees
with the query raise a score, each by a bounded amount.  The terms of least bounds, together
short of the k-th best score, are non-essential: a row in none of the other lists can't be
among the best.  So the essential lists are traversed, and their rows looked up under the
other terms while they can still reach that score.  The best rows of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 2048


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing terms count as 0."""
    vectors = column.combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


class Shard:
    """Rows of whole-number weights with a posting list, and a bound, per term.

    A posting list has its rows, their weights, and the ``leading`` rows of the largest weights.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray, leading: int = 50):
        self.ids, self.weights, self.columns = ids, weights, np.ascontiguousarray(weights.T)
        self.postings = []
        for column in self.columns:
            lists = [np.flatnonzero(column > 0), np.flatnonzero(column < 0)]
            self.postings.append([(rows, column[rows], rows[np.argsort(-np.abs(column[rows]))[:leading]]) for rows in lists])
        self.highest, self.lowest = np.maximum(weights.max(axis=0), 0), np.minimum(weights.min(axis=0), 0)

    def _best(self, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.weights[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return scores[order], self.ids[rows][order]

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) for a query, highest first, ties to smaller ids; never its own id."""
        bounds = np.where(query > 0, query * self.highest, query * self.lowest)
        terms = np.argsort(-bounds)
        terms = terms[bounds[terms] > 0]
        beyond = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # the most that terms from here on can add
        other = self.ids != own
        least = None
        for term in terms[:4]:  # rows that stand out under the strongest terms give a first k-th best score
            strong = self.postings[term][int(query[term] < 0)][2]
            scores, _ = self._best(query, strong[other[strong]], k)
            if len(scores) == k:
                least = scores[-1] if least is None else max(least, scores[-1])
        if least is None or least <= 0:  # even a row without any of the terms may be among the best
            return list(zip(*(x.tolist() for x in self._best(query, np.flatnonzero(other), k))))
        essential = int(np.argmax(beyond < least))
        raised, seen = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), bool)
        for term in terms[:essential]:
            rows, weights, _ = self.postings[term][int(query[term] < 0)]
            raised[rows] += weights * query[term]
            seen[rows] = True
        rows = np.flatnonzero(seen & other)
        for at in range(essential, len(terms) + 1):
            rows = rows[raised[rows] + beyond[at] >= least]
            if at < len(terms):
                raised[rows] += np.maximum(self.columns[terms[at]][rows] * query[terms[at]], 0)
        return list(zip(*(x.tolist() for x in self._best(query, rows, k))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row.

    Components x become floor(scale * x).  Returns query_id, rank (from 1), vec_id and score,
    ties to smaller ids.  Rows whose id or vector is null, or whose vector holds null or
    non-finite components, take no part.  Missing trailing components count as 0.  A repeated
    query id is asked once, with its least vector, and never finds rows of its own id; other
    repeated rows are ranked one by one.  ``is_query`` refers to columns of ``vectors``.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & value.isNotNull()).where(finite)
    rows = rows.select("id", "asks", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    n, asked = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(asked / QUERY_ROWS))
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    rows = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks, "block"))
    queries = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shards, "shard"))

    def search(asking: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and shard.num_rows:
            size = max(pa.compute.max(pa.compute.list_value_length(t.column("vector"))).as_py() for t in (asking, shard))
            rows = Shard(shard.column("id").to_numpy(), _matrix(shard.column("vector"), size))
            for own, query in zip(asking.column("id").to_pylist(), _matrix(asking.column("vector"), size)):
                found += [(own, vec_id, score) for score, vec_id in rows.search(query, own, k)]
        return pa.Table.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    found = queries.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
