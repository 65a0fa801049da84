"""Checks see real violations, and scorecards band the pass rate."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators.checks import Check, run_checks, run_checks_over_time
from carelake.plans import quality
from carelake.plans.marts import shared_marts


def test_checks_count_real_violations(spark):
    df = spark.createDataFrame(
        [("a", 1, True, 5.0), ("a", None, False, 150.0), ("b", 3, None, None), (None, 4, True, 0.5)],
        "k string, n int, f boolean, m double")
    parent = spark.createDataFrame([(1,), (3,)], "n int")
    checks = [Check("unique", "k"), Check("not_null", "k"), Check("accepted_range", "m", lo=1, hi=100),
              Check("accepted_values", "f", values=(True,)), Check("row_count", lo=1, hi=3),
              Check("relationship", "n", parent="p", parent_key="n")]
    out = {(r.check_type, r.column_name): r for r in run_checks(df, checks, {"p": parent}).collect()}
    assert out[("expect_column_values_to_be_unique", "k")].unexpected_count == 2
    assert out[("expect_column_values_to_not_be_null", "k")].unexpected_count == 1
    assert out[("expect_column_values_to_be_between", "m")].unexpected_count == 2
    assert out[("expect_column_values_to_be_in_set", "f")].unexpected_count == 1
    rc = out[("expect_table_row_count_to_be_between", None)]
    assert rc.unexpected_count == 4 and not rc.success
    fk = out[("expect_column_values_to_exist_in_parent", "n")]
    assert fk.unexpected_count == 1 and fk.element_count == 4


def test_scorecard_bands(spark):
    rows = [("expect_column_values_to_be_unique", True)] * 9 + [("expect_column_values_to_be_between", False)]
    res = spark.createDataFrame(rows, "check_type string, success boolean")
    card = quality.quality_scorecard(res, "suite", dt.datetime(2024, 4, 1)).first()
    assert (card.quality_score, card.quality_level, card.advice) == (90.0, "GOOD", "WARN")
    empty = quality.quality_scorecard(res.where(F.lit(False)), "suite", dt.datetime(2024, 4, 1)).first()
    assert (empty.total_checks, empty.quality_score, empty.quality_level) == (0, 0.0, "NEEDS IMPROVEMENT")


def test_category_scores_keep_every_category(spark):
    res = spark.createDataFrame([("expect_column_values_to_not_be_null", True),
                                 ("expect_column_values_to_be_between", False)],
                                "check_type string, success boolean")
    got = {r.category: (r.checks, r.score) for r in quality.quality_category_scores(res).collect()}
    assert got == {"completeness": (1, 100.0), "validity": (1, 0.0), "uniqueness": (0, None),
                   "consistency": (0, None)}


def test_assertions_flag_invented_bad_rows(spark):
    dim = spark.createDataFrame([("k1", "1", 7), ("k2", "2", 3), ("k3", "3", None)],
                                "hospital_key string, facility_id string, hospital_overall_rating bigint")
    assert [r.facility_id for r in quality.assert_valid_ratings(dim).collect()] == ["1"]


def test_mart_suites_count_rows(spark):
    some = spark.createDataFrame([(1,), (1,)], "n int")
    got = {r.suite_name: (r.table_name, r.row_count, r.success)
           for r in quality.validate_mart_suites({"a": some, "b": some.limit(0)}).collect()}
    assert got == {"marts.a": ("a", 2, True), "marts.b": ("b", 0, False)}


def test_validation_history_tells_when_a_check_broke(spark):
    days = [dt.datetime(2024, 4, d) for d in (1, 2, 3)]
    rows = [(d, "t", c, bad == 0, bad, 9) for c, counts in (("x", (0, 2, 0)), (None, (1, 1, 3))) for d, bad in zip(days, counts)]
    runs = spark.createDataFrame(rows, "run_time timestamp, check_type string, column_name string, success boolean, "
                                       "unexpected_count bigint, element_count bigint")
    got = {(r.column_name, r.run_time.day): (r.quality_score, r.previous_unexpected_count, r.change)
           for r in quality.validation_history(runs).collect()}
    assert got == {("x", 1): (50.0, None, "first"), ("x", 2): (0.0, 0, "broken"), ("x", 3): (50.0, 2, "fixed"),
                   (None, 1): (50.0, None, "first"), (None, 2): (0.0, 1, "same"), (None, 3): (50.0, 1, "same")}


def test_last_run_of_the_history_is_the_suite_itself(spark, small_dir):
    runs = jobs.validation_history(spark, small_dir)
    last = runs.agg(F.max("run_time")).first()[0]
    suite = jobs.validate_charge_suite(spark, small_dir)
    assert sorted(map(str, runs.where(F.col("run_time") == F.lit(last)).select(suite.columns).collect())) == \
        sorted(map(str, suite.collect()))
    first = runs.where(F.col("run_time") < F.lit(last))
    assert first.count() == 10 and first.agg(F.max("element_count")).first()[0] < runs.agg(F.max("element_count")).first()[0]


def test_history_and_runs_when_only_the_charges_change(spark, small_dir, scratch):
    """The history's first run is the suite over the first charge landing alone, and both runs stay readable."""
    charges = spark.read.parquet(f"{small_dir}/ipps_charges.parquet")
    landings = sorted(r[0] for r in charges.select("_loaded_at").distinct().collect())
    for name in ("hospital_general_info", "readmissions", "hospital_info_landings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    charges.where(F.col("_loaded_at") <= F.lit(landings[0])).write.parquet(f"{scratch}/ipps_charges.parquet")
    early = jobs.validate_charge_suite(spark, scratch).collect()
    history = jobs.validation_history(spark, small_dir).where(F.col("run_time") == F.lit(landings[0]))
    assert sorted(map(str, history.select(*quality.RESULT_COLUMNS).collect())) == sorted(map(str, early))
    charges.where(F.col("_loaded_at") > F.lit(landings[0])).write.mode("append").parquet(f"{scratch}/ipps_charges.parquet")
    late = jobs.validate_charge_suite(spark, scratch).collect()
    assert sorted(map(str, late)) != sorted(map(str, early))
    stored = jobs.store_validation_results(spark, scratch)
    runs = {r.run_id for r in stored.select("run_id").distinct().collect()}
    assert len(runs) == 2 and stored.count() == 20


def test_validation_results_store_keeps_other_runs(spark, scratch):
    res = spark.createDataFrame([("t", "c", True, 0, 5)],
                                "check_type string, column_name string, success boolean, unexpected_count bigint, "
                                "element_count bigint")
    root = f"{scratch}/results"
    quality.store_validation_results(res, root, "run-1", dt.datetime(2024, 4, 1))
    quality.store_validation_results(res, root, "run-2", dt.datetime(2024, 4, 2))
    stored = quality.store_validation_results(res, root, "run-2", dt.datetime(2024, 4, 3))
    got = sorted((r.run_id, r.run_time) for r in stored.collect())
    assert got == [("run-1", dt.datetime(2024, 4, 1)), ("run-2", dt.datetime(2024, 4, 3))]


def test_checks_over_time_equal_those_of_each_moment(spark):
    """Invented rows that appear over three days; the middle day brings none."""
    day = [dt.datetime(2024, 4, d) for d in (1, 2, 3)]
    rows = [(day[0], "a", 5), (day[0], None, 500), (day[2], "a", 7), (day[2], "a", None), (day[2], "b", -1), (day[0], "c", 1)]
    df = spark.createDataFrame(rows, "since timestamp, k string, n int")
    checks = [Check("unique", "k"), Check("not_null", "k"), Check("accepted_range", "n", lo=0, hi=100), Check("row_count", lo=4, hi=9)]
    times = spark.createDataFrame([(t,) for t in day], "run_time timestamp")
    found = {}
    for r in run_checks_over_time(df, checks, "since", times).collect():
        found.setdefault(r.run_time, set()).add(tuple(r)[1:])
    assert found == {t: {tuple(r) for r in run_checks(df.where(F.col("since") <= F.lit(t)), checks).collect()} for t in day}
    assert {r[4] for r in found[day[2]]} == {3, 1, 2, 6} and {r[4] for r in found[day[1]]} == {0, 1, 3}


def test_model_tests_count_the_bad_rows(spark, small_dir):
    """Real marts with invented faults: a repeated and a missing key, an unknown hospital, a rating of 7."""
    m = shared_marts(spark, small_dir)
    clean = {"ipps_charges": m.loaded("ipps_charges").limit(5), "stg_ipps_charges": m.stg_charges.limit(5),
             "stg_hospitals": m.stg_hospitals.where("hospital_overall_rating is not null").dropDuplicates(["facility_id"]).limit(5),
             "stg_readmissions": m.stg_readmissions.where("excess_readmission_ratio <= 5").limit(5),
             "int_charges_quality_merged": m.stg_charges.limit(5), "int_hospital_cost_metrics": m.stg_charges.limit(5),
             "int_readmission_analysis": m.stg_readmissions.limit(5), "dim_drg_codes": m.dim_drg_codes,
             "dim_geography": m.dim_geography.limit(5), "dim_dates": m.dim_dates, "fct_readmissions": m.fct_readmissions.limit(0),
             "fct_hospital_summary": m.hospital_summary.limit(0), "fct_state_summary": m.state_summary.limit(5)}
    hospitals = m.dim_hospitals.dropDuplicates(["hospital_key"]).orderBy("hospital_key").limit(4)
    keys = [r.hospital_key for r in hospitals.collect()]
    wrong = hospitals.where(F.col("hospital_key") == keys[0]).withColumn("hospital_overall_rating", F.lit(7).cast("bigint"))
    clean["dim_hospitals"] = hospitals.unionByName(wrong)
    charge = m.fct_charges.where("hospital_key is not null and markup_ratio between 1 and 100").orderBy("charge_key").limit(1)
    rows = [charge.withColumns({"hospital_key": F.lit(k), "charge_key": F.lit(c)})
            for k, c in ((keys[0], "a"), (keys[1], "a"), ("nobody", "b"), (None, None))]
    clean["fct_inpatient_charges"] = reduce(DataFrame.unionByName, rows)
    got = {(r.table_name, r.test_type, r.column_name): (r.failing_rows, r.status) for r in quality.run_model_tests(clean).collect()}
    fact, dim = "fct_inpatient_charges", "dim_hospitals"
    assert got[fact, "expect_column_values_to_be_unique", "charge_key"] == (2, "fail")
    assert got[fact, "expect_column_values_to_not_be_null", "charge_key"] == (1, "fail")
    assert got[fact, "expect_column_values_to_exist_in_parent", "hospital_key"] == (1, "fail")
    assert got[fact, "expect_column_values_to_be_between", "markup_ratio"] == (0, "pass")
    assert got[dim, "expect_column_values_to_be_unique", "hospital_key"] == (2, "fail")
    assert got[dim, "expect_column_values_to_be_between", "hospital_overall_rating"] == (1, "fail")
    assert got["assert_valid_ratings", "singular_test", None] == (1, "fail")
    assert len(got) == 58


def test_filtered_checks_count_only_rows_in_scope(spark):
    """Invented rows: a condition that is false or unknown keeps a row out of its check, failing or not."""
    rows = [("a", 5, True), ("a", -1, True), ("a", -1, False), ("b", None, True), ("x", 1, True), ("x", -1, None), (None, 1, True)]
    df = spark.createDataFrame(rows, "k string, n int, on boolean")
    parents = {"p": spark.createDataFrame([("a",), ("b",)], "id string")}
    checks = [Check("accepted_range", "n", lo=0, hi=9), Check("not_null", "k"), Check("unique", "k"), Check("row_count", lo=1, hi=5),
              Check("relationship", "k", parent="p", parent_key="id")]
    filtered = [replace(c, where=F.col("on")) for c in checks]
    got = {r.check_index: (r.unexpected_count, r.element_count, r.success) for r in run_checks(df, filtered, parents).collect()}
    assert got == {0: (1, 5, False), 1: (1, 5, False), 2: (2, 5, False), 3: (5, 5, True), 4: (1, 5, False)}
    whole = {tuple(r) for r in run_checks(df.where("on"), checks, parents).collect()}
    assert whole == {tuple(r) for r in run_checks(df, filtered, parents).collect()}
    day = df.withColumn("since", F.lit(dt.datetime(2024, 4, 1)))
    times = day.select(F.col("since").alias("run_time")).distinct()
    assert {tuple(r)[1:] for r in run_checks_over_time(day, filtered[:4], "since", times).collect()} == {r for r in whole if r[0] < 4}
