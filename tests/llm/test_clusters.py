"""Clusters against the plain algorithm."""

from __future__ import annotations

import hashlib

import numpy as np

from carelake.llm import jobs
from carelake.llm.clusters import cluster_vectors, distinct_rows


def plain_clusters(ids, vectors, k, rounds, seed=1):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:k]]
    for step in range(rounds + 1):
        distance = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else old
                                  for c, old in enumerate(centroids)])
    return cluster, distance.min(axis=1), centroids


def test_clusters_match_the_plain_algorithm(spark):
    rng = np.random.default_rng(3)
    for dims in (5, 6):
        vectors = np.concatenate([rng.integers(-60, 60, (400, dims)), np.tile(rng.integers(-9, 9, (1, dims)), (200, 1))])
        table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<long>")
        found = {r.vec_id: r for r in cluster_vectors(table.repartition(5), dims, k=7).collect()}
        cluster, distance, centroids = plain_clusters(range(600), vectors, 7, 3)
        assert [found[i].cluster for i in range(600)] == cluster.tolist()
        assert [found[i].distance for i in range(600)] == distance.tolist()
        for i in range(600):
            assert found[i].centroid == centroids[cluster[i]].tolist()
            assert found[i].inertia == distance.sum()
            assert found[i].cluster_inertia == distance[cluster == cluster[i]].sum()


def test_odd_rows(spark):
    rows = [(1, [0, 0], "x"), (1, [0, 0], "x"), (None, [9, 9], "x"), (2, None, "x"), (3, [1], "x"), (4, [None, 1], "x"), (5, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster string")
    found = cluster_vectors(table, 2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert cluster_vectors(table.limit(0), 2).count() == 0


def test_dictionaries_lose_nothing():
    part = np.random.default_rng(4).integers(-(2**40), 2**40, (50, 3)).repeat(3, axis=0)
    entries, code = distinct_rows(part)
    assert len(entries) == 50 and (entries[code] == part).all()


def test_columns_of_the_job(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (90, 64)).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(90, [0.5] * 63), (91, [float("nan")] * 64), (92, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = {r.vec_id: r for r in jobs.vector_clusters(spark, scratch).collect()}
    cluster, distance, centroids = plain_clusters(range(90), np.floor(vectors.astype(float) * 64).astype(int), 16, 3)
    assert sorted(found) == list(range(90))
    for i in range(90):
        text = ",".join(map(str, centroids[cluster[i]].tolist()))
        assert tuple(found[i]) == (i, cluster[i], distance[i], distance[cluster == cluster[i]].sum(), distance.sum(),
                                   hashlib.sha256(text.encode()).hexdigest())
