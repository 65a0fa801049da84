"""Exact top-k search by inner product, with a KD-tree for each shard of vectors.

A tree splits its vectors at the median of the widest dimension and keeps a tight box
around each part.  No vector in a box can score higher with a query than the box's best
corner, so a search opens the most promising box first and stops when no box is left that could
reach the k-th best score found so far.  Every query first searches one shard; the k-th
score from there goes with it to all the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128
LOWEST = -(2**63)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector is null or empty, or has a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class BoxTree:
    """KD-tree over the rows of an integer matrix; ``ids`` decide between equal scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        largest = int(np.abs(vectors).max(initial=0))
        exact = vectors.shape[1] * largest * largest < 2**50
        self.kind = np.float64 if exact else np.int64  # floats hold such sums exactly and multiply faster
        order = np.arange(len(ids))
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int, int, int]] = []
        self._split(vectors, order, 0, len(order), leaf_rows)
        self.ids, self.vectors = ids[order], vectors[order].astype(self.kind)

    def _split(self, vectors: np.ndarray, order: np.ndarray, low: int, high: int, leaf_rows: int) -> int:
        part = vectors[order[low:high]]
        bottom, top = part.min(axis=0), part.max(axis=0)
        me = len(self.nodes)
        self.nodes.append((bottom.astype(self.kind), top.astype(self.kind), low, high, -1, -1))
        if high - low > leaf_rows:
            middle = (high - low) // 2
            widest = int(np.argmax(top - bottom))
            order[low:high] = order[low:high][np.argpartition(part[:, widest], middle)]
            left = self._split(vectors, order, low, low + middle, leaf_rows)
            right = self._split(vectors, order, low + middle, high, leaf_rows)
            self.nodes[me] = (*self.nodes[me][:4], left, right)
        return me

    def bound(self, query: np.ndarray, node: int) -> int:
        """The highest score that any vector in the node's box can have."""
        bottom, top = self.nodes[node][:2]
        return int(np.maximum(query * bottom, query * top).sum())

    def search(self, query_id: int, query: np.ndarray, k: int, floor: int = LOWEST) -> list[tuple[int, int]]:
        """The k best (score, id) but the query itself, without those that score below ``floor``."""
        if np.abs(query).max(initial=0) * np.abs(self.vectors).max(initial=0) * len(query) >= 2**50:
            query, vectors = query.astype(np.int64), self.vectors.astype(np.int64)
        else:
            query, vectors = query.astype(self.kind), self.vectors
        best: list[tuple[int, int]] = []
        open_nodes = [(-self.bound(query, 0), 0)]
        while open_nodes and -open_nodes[0][0] >= floor:
            node = heapq.heappop(open_nodes)[1]
            _, _, low, high, left, right = self.nodes[node]
            if left >= 0:
                for child in (left, right):
                    if (bound := self.bound(query, child)) >= floor:
                        heapq.heappush(open_nodes, (-bound, child))
                continue
            scores = vectors[low:high] @ query
            for i in np.flatnonzero(scores >= floor).tolist():
                entry = (int(scores[i]), -int(self.ids[low + i]))
                if entry[1] == -query_id or len(best) == k and entry <= best[0]:
                    continue
                (heapq.heappush if len(best) < k else heapq.heapreplace)(best, entry)
                if len(best) == k:
                    floor = max(floor, best[0][0])
        return [(score, -other) for score, other in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own.

    Both tables have vec_id (long) and vector (array<long>).  Returns query_id, rank (from 1),
    vec_id, score; equal scores go to the smaller vec_id.  Rows without id or vector take no part;
    of rows that repeat an id the smallest vector counts; vectors of another length
    than the query's are not compared with it.  Scores must fit in a long.  Shards and blocks of
    queries are bounded by ``shard_rows`` and ``query_rows``, and each pair of them is a task's work.
    """
    def one_each(df: DataFrame) -> DataFrame:
        return (df.where("vec_id is not null and vector is not null").groupBy("vec_id")
                .agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")))

    vectors, queries = stored(one_each(vectors), "vectors"), stored(one_each(queries), "queries")
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    members = vectors.select("size", home.alias("shard"), F.col("vec_id").alias("member"), "vector",
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("size", home.alias("home"), block.alias("block"), F.col("vec_id").alias("query_id"), "vector")

    def search(key: tuple, entries: Iterator[pa.Table] | pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if entries.num_rows and wanted.num_rows:
            size = key[0].as_py()
            matrix, asks = (t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                            for t in (entries, wanted))
            tree = BoxTree(entries["member"].to_numpy(), matrix)
            for query_id, query, floor in zip(wanted["query_id"].to_pylist(), asks, wanted["floor"].to_pylist(),
                                              strict=True):
                found += [(query_id, other, score) for score, other in tree.search(query_id, query, k, floor)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]

    def searched(wanted: DataFrame) -> DataFrame:
        return members.groupBy(keys).cogroup(wanted.groupBy(keys)).applyInArrow(
            search, "query_id long, vec_id long, score long")

    first = stored(searched(asked.select("size", F.col("home").alias("shard"), "block", "query_id", "vector",
                                         F.lit(LOWEST).alias("floor"))), "first-shard")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = asked.join(floors, "query_id", "left").select(
        "size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "home", "block", "query_id", "vector",
        F.coalesce("floor", F.lit(LOWEST)).alias("floor")).where("shard <> home").drop("home")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(searched(others)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
