"""Distributed global ordering and percentiles against Spark's one-partition windows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators.aggregates import first_in, group_percentiles, keep_best, safe_corr
from carelake.operators.ordering import Numbering, add_numberings, add_row_numbers


def sample(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([1, 2, 2, 3, 5, 8, None]) if i % 11 else None,
             float(rnd.randint(0, 40)), rnd.randint(1, 9)) for i in range(n)]
    return spark.createDataFrame(rows, "id int, g string, v int, x double, w int").repartition(5)


def test_ranks_and_running_sums_match_windows(spark):
    df = sample(spark)
    ours = add_numberings(df, ["id"], [Numbering("v", ascending=False, rank="r", dense_rank="d", running_sum=("run", "w"))])
    # Reference: Spark's own window over the whole table, NULL counted as the highest value.
    o = Window.orderBy(F.col("v").desc_nulls_first())
    ref = df.select("id", F.rank().over(o).alias("r"), F.dense_rank().over(o).alias("d"),
                    F.sum("w").over(o.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"))
    a = sorted(ours.select("id", "r", "d", "run").collect())
    b = sorted(ref.collect())
    assert a == b


def test_row_numbers_and_ntiles_match_windows(spark):
    df = sample(spark)
    ours = add_row_numbers(df, [("x", True), ("id", True)], row_number="rn",
                           ntiles={"q": 4, "dec": 10, "big": 700})
    o = Window.orderBy(F.col("x").asc_nulls_last(), "id")
    ref = df.select("id", F.row_number().over(o).alias("rn"), F.ntile(4).over(o).alias("q"),
                    F.ntile(10).over(o).alias("dec"), F.ntile(700).over(o).alias("big"))
    assert sorted(ours.select("id", "rn", "q", "dec", "big").collect()) == sorted(ref.collect())


def test_group_percentiles_match_exact_percentile(spark):
    df = sample(spark, 800)
    ours = group_percentiles(df, ["g"], {"p10": ("x", 0.1), "p50": ("x", 0.5), "p90": ("x", 0.9)})
    ref = df.where(F.col("x").isNotNull()).groupBy("g").agg(
        F.percentile("x", 0.1).alias("p10"), F.percentile("x", 0.5).alias("p50"), F.percentile("x", 0.9).alias("p90"))
    a = {r.g: r for r in ours.collect()}
    b = {r.g: r for r in ref.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("p10", "p50", "p90"):
            assert abs(a[k][c] - b[k][c]) < 1e-9


def test_percentiles_of_one_hot_group_and_single_values(spark):
    rows = [("hot", float(i)) for i in range(1000)] + [("one", 5.0), ("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r.g: r.m for r in group_percentiles(df, ["g"], {"m": ("x", 0.5)}).collect()}
    assert out == {"hot": 499.5, "one": 5.0, "two": 2.5}


def test_percentiles_do_not_depend_on_the_sketch(spark):
    """A hot group, ties on most rows, NULL keys and values, and bands from one rank to half of all rows wide."""
    x = F.when(F.col("id") % 3 == 0, 7.5).when(F.col("id") % 11 == 0, None).otherwise(F.round(F.rand(3) * 500, 1))
    df = spark.range(30_000).select(
        F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise((F.col("id") % 40).cast("string")).alias("g"),
        x.alias("x"), (F.col("id") % 13).alias("y")).repartition(9)
    wanted = {"low": ("x", 0.0), "third": ("x", 1 / 3), "mid": ("x", 0.5), "top": ("y", 1.0), "most": ("y", 0.9)}
    exact = {r.g: r[1:] for r in df.groupBy("g").agg(*[F.percentile(c, p) for c, p in wanted.values()]).collect()}
    for accuracy in (8, 100, 10_000):
        ours = {r.g: r[1:] for r in group_percentiles(df, ["g"], wanted, accuracy).collect()}
        assert ours.keys() == exact.keys()
        assert all(abs(a - b) < 1e-9 for g in exact for a, b in zip(ours[g], exact[g], strict=True))


def test_keep_best_prefers_more_readmissions_and_handles_nulls(spark):
    rows = [("k", 50, 5), ("k", 80, None), ("k", 80, 3), ("j", 10, None)]
    df = spark.createDataFrame(rows, "k string, d int, r int")
    order = first_in(F.col("d"), F.col("r"), descending=[True, True])
    out = {r.k: (r.d, r.r) for r in keep_best(df, ["k"], order).collect()}
    assert out == {"k": (80, 3), "j": (10, None)}


def test_safe_corr_is_null_for_constant_side(spark):
    df = spark.createDataFrame([(3, 1.0, 2.0), (3, 2.0, 4.1), (3, 3.0, 5.9)], "r int, x double, y double")
    out = df.agg(safe_corr("r", "x").alias("c0"), safe_corr("x", "y").alias("c1")).first()
    assert out.c0 is None and out.c1 > 0.99


def test_group_order_columns_match_windows(spark):
    df = sample(spark, 600)
    ours = add_numberings(df, ["id"], [Numbering(
        "v", ascending=False, group="g", row_number="rn", running_sum=("run", "w"), previous=("prev", "x"), following=("next", "x"))])
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first(), F.col("id").asc_nulls_last())
    frame = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    ref = df.select("id", F.row_number().over(w).alias("rn"), F.lag("x").over(w).alias("prev"),
                    F.lead("x").over(w).alias("next"), F.sum("w").over(frame).alias("run"))
    assert sorted(ours.select("id", "rn", "prev", "next", "run").collect()) == sorted(ref.collect())


def test_running_sums_keep_nulls_and_decimals(spark):
    rows = [(1, "a", 1, None), (2, "a", 2, Decimal("1.10")), (3, "a", 3, None), (4, "a", 3, Decimal("2.05")), (5, "b", 4, None)]
    df = spark.createDataFrame(rows, "id int, g string, k int, v decimal(9,2)")
    out = add_numberings(df, ["id"], [Numbering("k", running_sum=("run", "v")), Numbering("k", group="g", running_sum=("own", "v"))])
    assert out.schema["run"].dataType == df.groupBy().agg(F.sum("v").alias("s")).schema["s"].dataType
    a, b = Decimal("1.10"), Decimal("3.15")
    assert sorted((r.id, r.run, r.own) for r in out.collect()) == [
        (1, None, None), (2, a, a), (3, b, b), (4, b, b), (5, b, None)]


def test_several_orders_by_hand(spark):
    """Five hospitals in two states, two of them equal in volume; one table is written for all orders."""
    rows = [("h1", "TX", 50, 9.0), ("h2", "TX", 80, 7.0), ("h3", "TX", 50, 8.0), ("h4", "UT", 90, None), ("h5", None, 10, 7.0)]
    df = spark.createDataFrame(rows, "id string, state string, volume long, charge double").repartition(3)
    out = add_numberings(df, ["id"], [
        Numbering("volume", ascending=False, rank="rank", dense_rank="dense", running_sum=("total", "volume")),
        Numbering("charge", ntiles={"half": 2}, row_number="place"),
        Numbering("volume", ascending=False, group="state", row_number="own", running_sum=("own_total", "volume"),
                  previous=("before", "charge"), following=("after", "charge"))])
    columns = ["id", "rank", "dense", "total", "half", "place", "own", "own_total", "before", "after"]
    assert out.columns[:4] == df.columns and set(out.columns[4:]) == set(columns[1:])
    assert sorted(tuple(r) for r in out.select(columns).collect()) == [
        ("h1", 3, 3, 270, 2, 4, 2, 180, 7.0, 8.0),
        ("h2", 2, 2, 170, 1, 1, 1, 80, None, 9.0),
        ("h3", 3, 3, 270, 1, 3, 3, 180, 9.0, None),
        ("h4", 1, 1, 90, 2, 5, 1, 90, None, None),
        ("h5", 5, 4, 280, 1, 2, 1, 10, None, None)]
    assert add_numberings(df.limit(0), ["id"], [Numbering("volume", rank="rank")]).count() == 0
