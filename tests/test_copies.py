"""Facts and places that repeat are held once with their number; what counts or adds up them stays the same."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators.aggregates import group_percentiles
from carelake.operators.checks import Check, run_checks
from carelake.operators.copies import COPIES, repeated
from carelake.plans import dimensions, facts, quality, reports, summaries
from compare import compare

PLACES = 12


@pytest.fixture(scope="module")
def city(spark):
    """Charges and hospitals made up for the test: one city with many ZIP codes, and a charge without one."""
    zips = [f"{10000 + i}" for i in range(PLACES)]
    charges = spark.createDataFrame(
        [(f"{i:06d}", "Springfield", "25", z, "MA", str(i % 4 + 1), "Metro", "003", "DRG 003", 10 + i,
          Decimal(500 + 7 * i), Decimal(120), Decimal(100 + 60 * i)) for i, z in enumerate([*zips[1:], None])],
        "hospital_id string, city string, state_fips_code string, zip_code string, state_abbreviation string, "
        "ruca_code string, ruca_description string, drg_code string, drg_description string, total_discharges bigint, "
        "avg_covered_charges decimal(18,2), avg_total_payment decimal(18,2), avg_medicare_payment decimal(18,2)")
    hospitals = spark.createDataFrame(
        [(f"{i:06d}", "Springfield" if i else "Salem", "MA", z, f"County {i % 3}") for i, z in enumerate(zips)],
        "facility_id string, city string, state string, zip_code string, county string")
    dim = hospitals.select(F.concat(F.lit("k"), "facility_id").alias("hospital_key"), "facility_id", F.lit("H").alias("facility_name"),
                           "state", F.lit("Tribal").alias("hospital_ownership"), F.lit(3).alias("hospital_overall_rating"),
                           F.lit(True).alias("is_current"))
    places = dimensions.counted_geography(charges, hospitals)
    return {"charges": charges, "dim": dim, "places": places, "geography": dimensions.dim_geography(charges, hospitals),
            "counted": facts.counted_charges(charges, dim, dimensions.dim_drg_codes(charges), places).cache()}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_places_grow_with_the_places_of_a_city_not_with_their_pairs(city):
    whole = city["geography"].drop("county")
    assert whole.count() > (PLACES - 2) ** 2 and city["places"].count() < 3 * PLACES
    assert not compare(rows(repeated(city["places"]).select(*whole.columns)), rows(whole), whole.columns)


def test_each_charge_is_held_once_and_stands_in_the_fact_as_often_as_before(city):
    fact = facts.fct_inpatient_charges(city["charges"], city["dim"], dimensions.dim_drg_codes(city["charges"]), city["geography"])
    assert city["counted"].count() == city["charges"].count() < fact.count()
    assert COPIES not in fact.columns
    assert not compare(rows(repeated(city["counted"])), rows(fact), fact.columns)


@pytest.mark.parametrize("report", [
    lambda c, city: reports.dash_urban_rural(c, city["places"]),
    lambda c, city: reports.dash_by_ownership(c, city["dim"]),
    lambda c, city: reports.dash_top_hospitals(c, city["dim"]),
    lambda c, city: reports.dash_quality_summary(c),
    lambda c, city: summaries.charges_by_hospital(c),
    lambda c, city: quality.profile_columns(c),
    lambda c, city: quality.assert_business_rules(c, c.sparkSession.createDataFrame(
        [], "readmission_key string, facility_id string, number_of_discharges bigint, number_of_readmissions bigint")),
    lambda c, city: group_percentiles(c, ["drg_code"], {"p": ("avg_covered_charges", 0.3)}),
    lambda c, city: run_checks(c, [Check("unique", "charge_key"), Check("not_null", "hospital_key"), Check("row_count", lo=1, hi=5),
                                   Check("accepted_range", "markup_ratio", lo=1, hi=2)]),
], ids=["place", "ownership", "hospitals", "summary", "totals", "profile", "rules", "percentile", "checks"])
def test_results_over_counted_charges_equal_those_over_all_rows(city, report):
    got, want = report(city["counted"], city), report(repeated(city["counted"]), city)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert not compare(rows(got), rows(want), want.columns)
