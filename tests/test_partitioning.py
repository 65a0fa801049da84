"""Results do not depend on how many partitions the work is spread over."""

from __future__ import annotations

from carelake.operators.aggregates import group_percentiles
from carelake.operators.ordering import Numbering, add_numberings
from carelake.plans import facts, reports
from carelake.plans.marts import Marts
from compare import compare


def run_with_partitions(spark, n, build):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return sorted(build().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_distributed_ordering_is_partition_independent(spark):
    df = spark.range(3000).selectExpr("id", "id % 37 AS v", "CAST(id % 5 AS STRING) AS g", "id % 11 AS w")

    def build():
        out = add_numberings(df.repartition(7), ["id"], [
            Numbering("v", ascending=False, rank="r", dense_rank="d", running_sum=("run", "w")), Numbering("v", ntiles={"q": 4}),
            Numbering("v", group="g", row_number="grn", previous=("prev", "w"))])
        return out.select("id", "r", "d", "run", "q", "grn", "prev")

    assert run_with_partitions(spark, 3, build) == run_with_partitions(spark, 13, build)


def test_percentiles_and_reports_are_partition_independent(spark, small_dir):
    m = Marts(spark, small_dir)

    def build():
        fact = facts.fct_inpatient_charges(m.stg_charges.repartition(9), m.dim_hospitals, m.dim_drg_codes,
                                           m.dim_geography)
        return reports.dash_top_drgs(fact, m.dim_drg_codes).join(
            group_percentiles(fact, ["drg_code"], {"p50": ("avg_covered_charges", 0.5)}), "drg_code")

    a, b = run_with_partitions(spark, 2, build), run_with_partitions(spark, 17, build)
    # Double sums may differ in their last bits with the summation order; compare within tolerance.
    problems = compare(a, b, list(a[0].asDict()))
    assert not problems, "\n".join(problems)
