"""Hand-worked cases for the cleaning, classification, key and repair expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.plans import dimensions, facts, staging
from carelake.sources import raw as raw_io
from carelake.sources import schemas


def one(spark, exprs, rows, schema):
    return spark.createDataFrame(rows, schema).select(*exprs).collect()


def test_money_and_counts(spark):
    out = one(spark, [C.parse_amount("v").alias("a"), C.parse_whole("v").alias("w")],
              [(" $1,234.50 ",), ("",), ("12345.67",), ("$0.00",), (None,)], "v string")
    assert [r.a for r in out] == [Decimal("1234.50"), None, Decimal("12345.67"), Decimal("0.00"), None]
    assert one(spark, [C.parse_whole("v").alias("w")], [("1,049",)], "v string")[0].w == 1049


def test_rounded_counts_and_sentinels(spark):
    out = one(spark, [C.parse_rounded("v").alias("n")], [("45.0",), ("N/A",), ("45.5",), (None,)], "v string")
    assert [r.n for r in out] == [45, None, 46, None]


def test_strict_count_fails_and_lenient_is_null(spark):
    df = spark.createDataFrame([("Too Few to Report",)], "v string")
    with pytest.raises(Exception):
        df.select(C.parse_count("v", strict=True)).collect()
    assert df.select(C.parse_count("v", strict=False).alias("n")).first().n is None


def test_month_day_year_dates(spark):
    out = one(spark, [C.parse_mdy("v").alias("d")], [("7/1/2020",), ("07/01/2020",), ("02/30/2023",), ("N/A",)],
              "v string")
    assert [r.d for r in out] == [dt.date(2020, 7, 1), dt.date(2020, 7, 1), None, None]


def test_ownership_rules_as_published_and_corrected(spark):
    rows = [("Voluntary non-profit - Private",), ("Government - State",), ("Tribal",), (None,), ("Cooperative",)]
    out = one(spark, [C.classify_ownership("v").alias("p"), C.classify_ownership("v", corrected=True).alias("c")],
              rows, "v string")
    assert [r.p for r in out] == ["Proprietary", "Government", "Tribal", "Unknown", "Unknown"]
    assert out[0].c == "Voluntary non-profit"


def test_measure_category_hip_knee_is_other(spark):
    out = one(spark, [C.classify_measure("v").alias("m")],
              [("READM-30-HIP-KNEE-HRRP",), ("READM-30-THA-TKA-HRRP",), ("READM-30-AMI-HRRP",)], "v string")
    assert [r.m for r in out] == ["Other", "Hip/Knee Replacement", "Acute Myocardial Infarction"]


def test_drg_category_uses_two_leading_digits(spark):
    out = one(spark, [C.drg_category("v").alias("c")], [("003",), ("023",), ("470",), ("570",)], "v string")
    assert [r.c for r in out] == ["Other", "Pre-Major Diagnostic Categories", "Eye", "Eye"]


def test_ruca_and_census_labels(spark):
    region, division = C.census("s")
    out = one(spark, [C.ruca_class("r").alias("u"), C.ruca_class("r", floor=True).alias("f"),
                      division.alias("d")], [("1", "VA"), ("1.1", "AL"), ("10", "XX"), ("99", None)],
              "r string, s string")
    assert [r.u for r in out] == ["Urban", "Unknown", "Remote Rural", "Unknown"]
    assert [r.f for r in out] == ["Urban", "Urban", "Remote Rural", "Unknown"]
    assert [r.d for r in out] == ["East South Central", "South Atlantic", "Other", "Other"]


def test_surrogate_key_matches_published_hash(spark):
    out = one(spark, [C.surrogate_key("a", "b").alias("k"), C.surrogate_key("a", "n").alias("kn")],
              [("010001", "003", None)], "a string, b string, n string")
    assert out[0].k == "6157879f7889a688f8040a1193234e6e"
    import hashlib
    assert out[0].kn == hashlib.md5(b"010001-_dbt_utils_surrogate_key_null_").hexdigest()


def _charge_fact(spark, rows):
    schema = ("hospital_id string, drg_code string, state_abbreviation string, city string, zip_code string, "
              "total_discharges bigint, avg_covered_charges decimal(18,2), avg_total_payment decimal(18,2), "
              "avg_medicare_payment decimal(18,2), hospital_key string, drg_key string, geography_key string")
    return facts.charge_measures(spark.createDataFrame(rows, schema))


def test_repair_cap_and_flags(spark):
    rows = [
        ("1", "001", "MA", "X", "1", 2, Decimal("50"), Decimal("120"), Decimal("100"), "h", "d", "g"),
        ("2", "001", "MA", "X", "1", 1, Decimal("12000000"), Decimal("1200"), Decimal("1000"), "h", "d", "g"),
        ("3", "001", "MA", "X", "1", 1, Decimal("50"), Decimal("60"), Decimal("0"), None, "d", "g"),
        ("4", "001", "MA", "X", "1", 1, Decimal("50"), Decimal("60"), None, "h", "d", "g"),
    ]
    out = {r.hospital_id: r for r in _charge_fact(spark, rows).collect()}
    a = out["1"]
    assert a.avg_covered_charges == Decimal("100.00") and a.markup_ratio == 1.0
    assert a.data_quality_flag_covered_charges_issue and a.has_data_quality_issues
    assert a.total_covered_charges == Decimal("200.00")
    b = out["2"]
    assert b.avg_covered_charges == Decimal("9999999.00") and b.markup_ratio_original == 12000.0
    assert b.markup_ratio == 100.0 and b.data_quality_flag_capped_charges
    assert b.data_quality_flag_capped_markup_ratio
    c = out["3"]
    assert c.markup_ratio is None and c.has_orphaned_hospital and not c.data_quality_flag_capped_markup_ratio
    d = out["4"]
    assert d.avg_covered_charges is None and d.markup_ratio is None
    assert not d.data_quality_flag_covered_charges_issue and not d.has_data_quality_issues


def test_calendar_published_and_corrected(spark):
    cal = {r.date_day: r for r in dimensions.dim_dates(spark, "2020-10-05", "2021-09-30").collect()}
    monday = cal[dt.date(2020, 10, 5)]
    assert monday.fiscal_year == 2021 and monday.fiscal_quarter == 1 and monday.is_weekend
    assert monday.day_of_week == 1 and monday.day_name == "Mon" and monday.month_name == "Oct"
    assert cal[dt.date(2021, 9, 30)].fiscal_quarter == 12
    fixed = {r.date_day: r for r in dimensions.dim_dates(spark, "2020-10-05", "2020-10-11",
                                                         corrected=True).collect()}
    assert not fixed[dt.date(2020, 10, 5)].is_weekend and fixed[dt.date(2020, 10, 10)].is_weekend
    assert dimensions.dim_dates(spark).count() == 1461


def test_width_rejects_name_first_offending_column(spark):
    cols = schemas.raw_columns("readmissions")
    ok = ["H", "1", "MA", "READM-30-AMI-HRRP", "10", None, "1.0", "1", "1", "1", "7/1/2020", "6/30/2023"]
    wide = list(ok)
    wide[2] = "  MASSACHUSETTS  "  # state wider than 10 after trimming
    wide[3] = "M" * 201
    df = spark.createDataFrame([ok + ["f", None], wide + ["f", None]],
                               ", ".join(f"{c} string" for c in cols) + ", _source_file string, _loaded_at timestamp")
    rej = raw_io.split_load_rejects(df, "readmissions").collect()
    assert len(rej) == 1 and rej[0].offending_column == "state" and rej[0].width == 10
    assert rej[0].actual_length == len("MASSACHUSETTS")
    assert raw_io.load_dataset(df, "readmissions").count() == 1


def test_null_tokens_become_null(spark):
    cols = schemas.raw_columns("readmissions")
    row = [" NULL ", "1", "null", "READM", "", None, "N/A", "1", "1", "1", "7/1/2020", "6/30/2023"]
    df = spark.createDataFrame([row + ["f", None]],
                               ", ".join(f"{c} string" for c in cols) + ", _source_file string, _loaded_at timestamp")
    r = raw_io.load_dataset(df, "readmissions").first()
    assert r.facility_name is None and r.state is None and r.number_of_discharges is None
    assert r.excess_readmission_ratio == "N/A"
    s = staging.stg_readmissions(raw_io.load_dataset(df, "readmissions")).first()
    assert s.excess_readmission_ratio is None
