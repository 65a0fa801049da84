"""Hand-worked cases for the readmission fact, the hospital summary and the charge fact's lookups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carelake.plans import dimensions, facts, summaries

READM = ("facility_id string, facility_name string, state string, measure_name string, "
         "number_of_discharges bigint, footnote string, excess_readmission_ratio decimal(10,4), "
         "predicted_readmission_rate decimal(10,4), expected_readmission_rate decimal(10,4), "
         "number_of_readmissions bigint, start_date date, end_date date")
D1, D2, END = dt.date(2020, 7, 1), dt.date(2019, 7, 1), dt.date(2023, 6, 30)


def test_dedupe_filters_before_choosing(spark):
    # Invented records for one hospital, measure and period.
    rows = [("1", "H", "MA", "READM-30-AMI-HRRP", 50, None, Decimal("1.0"), None, None, 5, D1, END),
            ("1", "H", "MA", "READM-30-AMI-HRRP", 80, None, Decimal("1.1"), None, None, 8, D1, END),
            ("1", "H", "MA", "READM-30-AMI-HRRP", 90, None, None, None, None, 9, D1, END),
            ("1", "H", "MA", "READM-30-AMI-HRRP", 40, None, Decimal("0.9"), None, None, 4, D2, END)]
    out = facts.dedupe_readmissions(spark.createDataFrame(rows, READM)).collect()
    assert sorted((r.start_date, r.number_of_discharges) for r in out) == [(D2, 40), (D1, 80)]


def test_readmission_fact_keys_and_categories(spark):
    rows = [("1", "H", "MA", "READM-30-HIP-KNEE-HRRP", 40, None, Decimal("1.0000"), None, None, 4, D2, END),
            ("2", "G", "ZZ", "READM-30-HF-HRRP", 20, None, Decimal("0.9000"), None, None, 2, D1, END)]
    deduped = facts.dedupe_readmissions(spark.createDataFrame(rows, READM))
    hosp = spark.createDataFrame([("k1", "1", True)], "hospital_key string, facility_id string, is_current boolean")
    geo = spark.createDataFrame([("g1", "MA")], "geography_key string, state_abbreviation string")
    out = {r.facility_id: r for r in facts.fct_readmissions(deduped, hosp, geo).collect()}
    one, two = out["1"], out["2"]
    assert one.start_date == D2 and one.start_date_key is None and one.end_date_key == END
    assert one.hospital_key == "k1" and one.geography_key == "g1" and one.measure_category == "Other"
    assert one.performance_category == "As Expected" and one.observed_readmission_rate == 0.1
    assert two.hospital_key is None and two.geography_key is None
    assert two.performance_category == "Better than Expected" and two.measure_category == "Heart Failure"
    stable = {r.facility_id: r.readmission_key for r in
              facts.fct_readmissions(deduped, hosp, geo, stable_keys=True).collect()}
    import hashlib
    assert stable["1"] == hashlib.md5(b"1-READM-30-HIP-KNEE-HRRP-2019-07-01-2023-06-30").hexdigest()


def test_hospital_without_facts_has_zero_counts_and_null_means(spark):
    hosp = spark.createDataFrame([("k1", "1", True)], "hospital_key string, facility_id string, is_current boolean")
    charges = spark.createDataFrame([], "hospital_key string, drg_code string, total_discharges bigint, "
                                        "total_covered_charges decimal(38,2), total_payments decimal(38,2), "
                                        "total_medicare_payments decimal(38,2), avg_covered_charges decimal(18,2), "
                                        "avg_total_payment decimal(18,2), avg_medicare_payment decimal(18,2), "
                                        "markup_ratio double")
    readm = spark.createDataFrame([], "hospital_key string, measure_name string, number_of_discharges bigint, "
                                      "number_of_readmissions bigint, excess_readmission_ratio decimal(10,4), "
                                      "predicted_readmission_rate decimal(10,4), "
                                      "expected_readmission_rate decimal(10,4)")
    r = summaries.fct_hospital_summary(charges, readm, hosp).first()
    assert r.distinct_drg_count == 0 and r.total_discharges == 0 and r.total_covered_charges == Decimal("0.00")
    assert r.avg_covered_charges is None and r.median_charge is None and r.overall_readmission_rate is None
    assert r.revenue_per_discharge is None and r.readmission_measure_count == 0


def test_two_zip_codes_in_one_city_repeat_the_key_and_the_fact_row(spark):
    charges = spark.createDataFrame(
        [("010001", "Acme", "Springfield", "1 Main", "25", "01001", "MA", "1", "Metro", "003", "DRG 003", 10,
          Decimal("500.00"), Decimal("120.00"), Decimal("100.00"))],
        "hospital_id string, hospital_name string, city string, street_address string, state_fips_code string, "
        "zip_code string, state_abbreviation string, ruca_code string, ruca_description string, drg_code string, "
        "drg_description string, total_discharges bigint, avg_covered_charges decimal(18,2), "
        "avg_total_payment decimal(18,2), avg_medicare_payment decimal(18,2)")
    hospitals = spark.createDataFrame(
        [("010001", "Springfield", "MA", "01001", "Hampden"), ("010002", "Springfield", "MA", "01002", "Hampden")],
        "facility_id string, city string, state string, zip_code string, county string")
    geo = dimensions.dim_geography(charges, hospitals)
    assert geo.count() == 2 and geo.select("geography_key").distinct().count() == 1
    dim_h = spark.createDataFrame([("k", "010001", True)], "hospital_key string, facility_id string, "
                                                           "is_current boolean")
    fact = facts.fct_inpatient_charges(charges, dim_h, dimensions.dim_drg_codes(charges), geo)
    assert fact.count() == 2
    fixed = dimensions.dim_geography_corrected(charges, hospitals)
    assert fixed.count() == 1
