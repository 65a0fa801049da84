"""Clusters of whole-number vectors around centroids, over dictionaries of subvectors.

Vectors are cut into short subvectors.  Each block of rows keeps the distinct ones of every place
in a dictionary of its own and stores only their numbers, which loses nothing.  A round computes the distance of each distinct
subvector to each centroid once; a vector's distance is the sum over its numbers.  New centroids come
from the same dictionaries: how often a cluster uses an entry, times the entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored

#: Components in a subvector.
WIDTH = 2
#: Rows that share dictionaries; their entries are numbered in 16 bits.
BLOCK_ROWS = 1 << 14


def distinct_rows(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix, and the number of each row among them."""
    first = code = np.zeros(len(part), dtype=np.int64)
    for column in part.T:
        values, own = np.unique(column, return_inverse=True)
        _, first, code = np.unique(code * len(values) + own, return_index=True, return_inverse=True)
    return part[first], code


def encode(vectors: DataFrame, dims: int) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, vector): ids, dictionaries one after the other, their sizes, and the codes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                matrix = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                parts = [distinct_rows(matrix[:, low : low + WIDTH]) for low in range(0, dims, WIDTH)]
                codes = np.array([code for _, code in parts], dtype=np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.concatenate([entries.ravel() for entries, _ in parts])], pa.list_(pa.int64())),
                     pa.array([[len(entries) for entries, _ in parts]], pa.list_(pa.int32())),
                     pa.array([codes.tobytes()], pa.binary())], ["ids", "entries", "sizes", "codes"])

    return vectors.select("vec_id", "vector").mapInArrow(
        scan, "ids array<long>, entries array<long>, sizes array<int>, codes binary")


def _dictionaries(row: dict, dims: int) -> list[tuple[slice, np.ndarray, np.ndarray]]:
    """Per subvector of a block: its place in the vector, the distinct values and the code of every row."""
    entries, codes = np.array(row["entries"], dtype=np.int64), np.frombuffer(row["codes"], dtype=np.uint16)
    found, at = [], 0
    for low, size, code in zip(range(0, dims, WIDTH), row["sizes"], codes.reshape(len(row["sizes"]), -1), strict=True):
        width = min(WIDTH, dims - low)
        found.append((slice(low, low + width), entries[at : at + size * width].reshape(size, width), code))
        at += size * width
    return found


def nearest(parts: list[tuple[slice, np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector of a block, the first of equals, and its squared distance."""
    total = np.zeros((len(parts[0][2]), len(centroids)), dtype=np.int64)
    for place, entries, code in parts:
        total += ((entries[:, None, :] - centroids[None, :, place]) ** 2).sum(axis=2)[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of the vectors nearest to each, rounded down; empty ones stay."""
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = _dictionaries(row, dims)
                cluster, _ = nearest(parts, centroids)
                sums = np.zeros((k, dims + 1), dtype=np.int64)  # the last column counts vectors
                sums[:, dims] = np.bincount(cluster, minlength=k)
                for place, entries, code in parts:
                    uses = np.bincount(cluster * len(entries) + code, minlength=k * len(entries)).reshape(k, -1)
                    sums[:, place] = uses @ entries
                c, p = np.indices(sums.shape)
                yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (c, p, sums)], ["cluster", "place", "total"])

    totals = (blocks.mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place")
              .agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect())  # k * (dims + 1) rows
    sums = {(r["cluster"], r["place"]): int(r["total"]) for r in totals}
    return np.array([[sums[c, p] // sums[c, dims] if sums.get((c, dims)) else int(old) for p, old in enumerate(row)]
                     for c, row in enumerate(centroids)], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, dims: int, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (vec_id long, vector array<long>) around ``k`` centroids.

    The first centroids are the vectors whose ids have the smallest SHA-256 after the seed; each of ``rounds``
    rounds moves them to the rounded mean of their vectors.  Returns a row for every vector: vec_id, cluster (from 0),
    distance (squared), cluster_inertia, inertia (distance summed over the cluster and over all) and centroid.
    Null vectors and those without exactly ``dims`` components, all set, take no part; rows that repeat an id count
    each; rows without id are clustered but start no centroid before others.  With fewer than ``k`` vectors each starts one.
    Squared distances must fit in a long.
    """
    sound = vectors.where((F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull()))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = sound.select("vector", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), dims)
    blocks = stored(encode(sound, dims), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance = nearest(_dictionaries(row, dims), centroids)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered")
    inertia = {r["cluster"]: int(r["sum"]) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    known = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(known), "cluster").select(  # at most k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
