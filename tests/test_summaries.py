"""Properties of the summaries: state totals against hospital totals, and published weights."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import reports, summaries


def test_corrected_state_totals_equal_hospital_totals(spark, small_dir):
    corrected = jobs.fct_state_summary_corrected(spark, small_dir)
    published = jobs.fct_state_summary(spark, small_dir)
    geo = jobs.dim_geography(spark, small_dir).groupBy("state_abbreviation").agg(
        F.countDistinct("geography_key").alias("k"))
    hs = jobs.fct_hospital_summary(spark, small_dir).join(
        jobs.dim_hospitals(spark, small_dir).select("hospital_key", "state").distinct(), "hospital_key")
    by_state = {r.state: r.d for r in hs.groupBy("state").agg(F.sum("total_discharges").alias("d")).collect()}
    k = {r.state_abbreviation: r.k for r in geo.collect()}
    for r in corrected.collect():
        assert r.state_total_discharges == by_state[r.state_abbreviation]
    pub = {r.state_abbreviation: r.state_total_discharges for r in published.collect()}
    dup = jobs.dim_hospitals(spark, small_dir).groupBy("facility_id").count().where("count > 1").count()
    if dup == 0:
        for r in corrected.collect():
            assert pub[r.state_abbreviation] == k[r.state_abbreviation] * r.state_total_discharges


def test_state_repetition_scales_sums_not_means(spark):
    # Invented: hospitals with 10 and 20 discharges in a state with three geography keys.
    summary = spark.createDataFrame(
        [("h1", 10, Decimal("100.00"), 1.0), ("h2", 20, Decimal("200.00"), 3.0)],
        "hospital_key string, total_discharges bigint, total_payments decimal(38,2), avg_total_payment double")
    for c, t in (("total_covered_charges", "decimal(38,2)"), ("total_medicare_payments", "decimal(38,2)"),
                 ("total_readmissions", "bigint"), ("total_readmission_discharges", "bigint"),
                 ("avg_medicare_payment", "double"),
                 ("avg_markup_ratio", "double"), ("avg_excess_readmission_ratio", "double"),
                 ("weighted_excess_ratio", "double")):
        summary = summary.withColumn(c, F.lit(None).cast(t))
    summary = summary.withColumn("avg_covered_charges", F.col("avg_total_payment"))
    dims = spark.createDataFrame([("h1", "MA", True), ("h2", "MA", True)],
                                 "hospital_key string, state string, is_current boolean")
    geo = spark.createDataFrame([("g1", "MA", "Northeast", "New England"), ("g2", "MA", "Northeast", "New England"),
                                 ("g3", "MA", "Northeast", "New England")],
                                "geography_key string, state_abbreviation string, census_region string, "
                                "census_division string")
    pub = summaries.fct_state_summary(summary, dims, geo).first()
    fixed = summaries.fct_state_summary(summary, dims, geo, corrected=True).first()
    assert pub.state_total_discharges == 90 and fixed.state_total_discharges == 30
    assert pub.state_avg_total_payment == fixed.state_avg_total_payment == 2.0
    assert pub.state_median_payment == 2.0
    # Sample deviation of [1,1,1,3,3,3] against [1,3].
    assert abs(pub.state_stddev_payments - (6 / 5) ** 0.5) < 1e-12
    assert abs(pub.state_stddev_charges - (6 / 5) ** 0.5) < 1e-12
    assert abs(fixed.state_stddev_charges - 2 ** 0.5) < 1e-12


def test_quality_vs_cost_weights(spark):
    # Invented: same rating; charge 100 with three readmission rows, charge 200 with none.
    hosp = spark.createDataFrame([("a", 3), ("b", 3)], "hospital_key string, hospital_overall_rating bigint")
    charges = spark.createDataFrame([("a", Decimal("100"), 1.0), ("b", Decimal("200"), 1.0)],
                                    "hospital_key string, avg_covered_charges decimal(18,2), markup_ratio double")
    readm = spark.createDataFrame([("a", Decimal("1.0")), ("a", Decimal("1.1")), ("a", Decimal("0.9"))],
                                  "hospital_key string, excess_readmission_ratio decimal(10,4)")
    pub = reports.dash_quality_vs_cost(hosp, charges, readm).first()
    fixed = reports.dash_quality_vs_cost(hosp, charges, readm, corrected=True).first()
    assert pub.avg_charge == 125.0 and fixed.avg_charge == 150.0
    assert abs(pub.avg_excess_readmission_ratio - 1.0) < 1e-12 and pub.hospital_count == 2
