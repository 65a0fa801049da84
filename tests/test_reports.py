"""Reports over a few invented fact rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from carelake.plans import diagnostics, reports
from carelake.plans.marts import Marts

FACT = ("charge_key string, hospital_key string, drg_key string, geography_key string, total_discharges bigint, "
        "total_covered_charges decimal(38,2), total_payments decimal(38,2), total_medicare_payments decimal(38,2), "
        "avg_covered_charges decimal(18,2), avg_total_payment decimal(18,2), avg_medicare_payment decimal(18,2), "
        "markup_ratio double, has_data_quality_issues boolean, has_orphaned_hospital boolean")


@pytest.fixture()
def charges(spark):
    """Hospital h1 has two DRG codes, one of them unknown (NULL key) and one on two rows; one hospital is an orphan."""
    def row(charge, hospital, drg, place, n, charge_mean, markup, issue):
        money = Decimal(charge_mean)
        return (charge, hospital, drg, place, n, money * n, money, money / 2, money, money, money / 2, markup, issue, hospital is None)

    rows = [row("h1-d1", "h1", "d1", "g1", 10, 100, 2.0, False), row("h1-d1", "h1", "d1", "g2", 10, 100, 2.0, False),
            row("h1-?", "h1", None, "g1", 5, 400, None, True), row("h2-d1", "h2", "d1", None, 1, 300, 5.0, False),
            row("h9-d2", None, "d2", "g1", 4, 50, 3.0, True)]
    return spark.createDataFrame(rows, FACT)


def test_dash_kpis_by_hand(charges):
    got = reports.dash_kpis(charges)
    assert tuple(got.first()) == (4, 30, Decimal(4500), 190.0, 3.0, 2, 2, 2, 40.0)
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(reports.dash_kpis(charges.limit(0)).first())[:3] == (0, None, None)


def test_top_drgs_and_drg_summary_by_hand(spark, charges):
    drgs = spark.createDataFrame([("d1", "001", "One", "Surgery"), ("d2", "002", "Two", "Medicine")],
                                 "drg_key string, drg_code string, drg_description string, drg_category_description string")
    got = [r.asDict() for r in reports.bi_drg_summary(charges, drgs).collect()]
    assert [(r["drg_code"], r["total_charge_records"], r["hospital_count"], r["total_discharges"]) for r in got] == [
        ("001", 2, 2, 21), ("002", 1, 0, 4)]
    assert (got[0]["median_charge"], got[0]["min_charge"], got[0]["max_charge"], got[0]["avg_markup_ratio"]) == (100, 100, 300, 3.0)
    assert got[0]["total_covered_charges"] == 2300 and got[1]["records_with_quality_issues"] == 1


def test_hospital_summary_by_hand(spark, charges):
    """Place g1 is listed twice, so charges there count twice; a DRG code without key counts as a charge but not as a code."""
    attributes = {c: "string" for c in reports.HOSPITAL_ATTRIBUTES}
    hospitals = spark.createDataFrame([tuple("h1" if c == "hospital_key" else None for c in attributes)],
                                      ", ".join(f"{c} {t}" for c, t in attributes.items()))
    places = spark.createDataFrame([("g1", "Rural"), ("g1", "Urban"), ("g2", "Rural")],
                                   "geography_key string, urban_rural_classification string")
    got = reports.bi_hospital_summary(charges, hospitals, places)
    r = got.first()
    assert got.count() == 1 and "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert (r.total_charge_records, r.distinct_drg_count, r.total_discharges, r.total_covered_charges) == (2, 1, 40, 7000)
    assert r.avg_charge_per_discharge == pytest.approx((100 * 3 + 400 * 2) / 5) and r.avg_markup_ratio == 2.0
    assert (r.records_with_quality_issues, r.orphaned_records, r.quality_issue_percentage) == (2, 0, 40.0)
    assert r.urban_rural_classification == "Urban"


def rows_of(df):
    return [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_hospital_tiles_by_hand(spark, charges):
    hospitals = spark.createDataFrame([("h1", "General", "MA", "Gov", 4), ("h2", "Old", "VT", "Gov", None)],
                                      "hospital_key string, facility_name string, state string, hospital_ownership string, "
                                      "hospital_overall_rating bigint")
    assert rows_of(reports.dash_top_hospitals(charges, hospitals)) == [
        ("General", "MA", "Gov", 4, 2, 25, 4000, 200.0, 2.0, 0), ("Old", "VT", "Gov", None, 1, 1, 300, 300.0, 5.0, 0)]
    assert rows_of(reports.dash_by_ownership(charges, hospitals)) == [("Gov", 2, 26, 4300, 225.0, 3.0, 4.0)]


def test_place_tiles_by_hand(spark, charges):
    """Place g1 is listed twice, so its charges count for each of its rows."""
    places = spark.createDataFrame([("g1", "MA", "Rural"), ("g1", "MA", "Urban"), ("g2", "VT", "Rural")],
                                   "geography_key string, state_abbreviation string, urban_rural_classification string")
    assert rows_of(reports.dash_by_state(charges, places)) == [("MA", 1, 30, 6000, 250.0, 2.0), ("VT", 1, 10, 1000, 100.0, 2.0)]
    assert rows_of(reports.dash_urban_rural(charges, places)) == [("Rural", 1, 25, 4000, 200.0, 2.0), ("Urban", 1, 15, 3000, 250.0, 2.0)]


def test_diagnosis_tiles_by_hand(spark, charges):
    """Code 001 is spelled in two ways, and both get its charges."""
    drgs = spark.createDataFrame([("d1", "001", "One", "Surgery"), ("d1", "001", "Uno", "Surgery"), ("d2", "002", "Two", "Medicine")],
                                 "drg_key string, drg_code string, drg_description string, drg_category_description string")
    one = (2, 21, 166.6667, 83.3333, 3.0, 2300, 250)
    assert rows_of(reports.dash_top_drgs(charges, drgs)) == [
        ("001", "One", "Surgery", *one), ("001", "Uno", "Surgery", *one), ("002", "Two", "Medicine", 1, 4, 50.0, 25.0, 3.0, 200, 25)]
    coded = charges.withColumn("drg_code", charges.drg_key)
    assert rows_of(reports.dash_by_drg_category(coded, drgs)) == [
        ("Surgery", 1, 42, 4600, 166.6667, 3.0), ("Medicine", 1, 4, 200, 50.0, 3.0)]


def test_quality_and_orphan_tiles_by_hand(spark, charges):
    flagged = charges.selectExpr("*", "coalesce(hospital_key, '09') as hospital_id", "true as data_quality_flag_covered_charges_issue",
                                 "markup_ratio > 2 as data_quality_flag_capped_charges", "false as data_quality_flag_capped_markup_ratio")
    assert rows_of(reports.dash_quality_summary(flagged)) == [(5, 2, 1, 5, 2, 0, 40.0)]
    assert rows_of(reports.dash_top_orphans(flagged)) == [("09", 1, 4, 200, 50.0)]
    assert rows_of(reports.dash_monthly_trend(flagged, date(2024, 4, 15))) == [(date(2024, 4, 1), 4, 30, 4500, 190.0)]
    hospitals = spark.createDataFrame([("h1", True), ("9", True), ("09", False)], "facility_id string, is_current boolean")
    assert rows_of(diagnostics.null_key_rate(flagged)) == [(5, 4, 1, 20.0)]
    assert rows_of(diagnostics.key_coverage(flagged, hospitals)) == [
        ("Charges table", 3), ("dim_hospitals (current)", 2), ("Charges with NULL hospital_key", 1)]
    assert rows_of(diagnostics.orphan_status(flagged, hospitals)) == [("09", "MISSING from dim_hospitals", 1)]
    staged = spark.createDataFrame([("09", "North", "VT"), ("09", "North", "VT"), ("8", "x", "y")],
                                   "facility_id string, facility_name string, state string")
    assert rows_of(diagnostics.orphan_source_trace(flagged, staged)) == [("09", "EXISTS in stg_hospitals", "North", "VT", 1)]


def test_wide_extract_moves_charges_without_attributes(spark, small_dir, capsys):
    m = Marts(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reports.bi_charges_wide(m.fct_charges, m.dim_hospitals, F.broadcast(m.dim_drg_codes), m.dim_geography).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert moved and not [part for part in moved if "revenue_per_discharge#" in part and "facility_name#" in part]
