"""Top-k search against a full scan."""

from __future__ import annotations

import numpy as np

from carelake.llm.vectors import top_k, whole_numbers


def test_top_k_matches_a_full_scan(spark):
    rng = np.random.default_rng(8)
    matrix = np.concatenate([rng.integers(-9, 9, (300, 5)), np.tile(rng.integers(-9, 9, (1, 5)), (40, 1))])
    rows = [(i * 7, v) for i, v in enumerate(matrix.tolist())]
    table = spark.createDataFrame([*rows, (None, [1] * 5), (3, None), (5, [9, 9])], "vec_id long, vector array<long>")
    found = {}
    for r in top_k(table, table.where("vec_id % 5 = 0"), 4, shard_rows=60, query_rows=20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = {}
    for q, v in rows:
        if q % 5 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:4]
            expected[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert {q: sorted(x) for q, x in found.items()} == expected


def test_fewer_rows_than_k_and_unsound_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]),
            (5, None), (6, []), (1, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>").select("vec_id", whole_numbers(
        __import__("pyspark").sql.functions.col("v")).alias("vector"))
    assert [tuple(r) for r in top_k(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 128 * 256 - 256)]
    assert top_k(table.limit(0), table, 5).count() == 0
    assert top_k(table, table.limit(0), 5).count() == 0


def test_large_components_are_added_as_whole_numbers(spark):
    table = spark.createDataFrame([(0, [2**30, 1]), (1, [2**30, 3]), (2, [2**30, 2])], "vec_id long, vector array<long>")
    assert [r.vec_id for r in top_k(table, table.where("vec_id = 0"), 2).orderBy("rank").collect()] == [1, 2]
