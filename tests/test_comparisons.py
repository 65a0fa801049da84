"""Hand-worked cases on a few invented rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from carelake.plans import comparisons


def test_case_mix_payment_index(spark):
    rows = [("a", "1", 10, D(100)), ("a", "1", 10, D(100)), ("b", "1", 30, D(200)), ("b", "2", 5, D(50)), ("c", "1", 0, D(9)),
            ("c", "1", 4, None)]
    df = spark.createDataFrame(rows, "hospital_id string, drg_code string, total_discharges int, avg_total_payment decimal(18,2)")
    found = {r.hospital_id: r for r in comparisons.case_mix_payment_index(df).collect()}
    assert set(found) == {"a", "b"}
    assert found["a"].payment_index == pytest.approx(1000 / 1750)
    assert (found["b"].drg_count, found["b"].actual_payments) == (2, D(6250))
    assert found["b"].expected_payments == pytest.approx(30 * 175 + 250)


def test_readmission_period_change(spark):
    d = [date(2019, 7, 1), date(2020, 7, 1), date(2021, 7, 1)]
    rows = [("a", "m", d[0], d[1], D("1.1")), ("a", "m", d[1], d[2], D("1.0")), ("a", "n", d[1], d[2], None),
            ("b", "m", None, d[2], D(1)), ("a", "m", d[0], d[2], D("1.1"))]
    df = spark.createDataFrame(rows, "facility_id string, measure_name string, start_date date, end_date date, "
                                     "excess_readmission_ratio decimal(10,4)")
    found = {(r.measure_name, r.start_date, r.end_date): (r.previous_ratio, r.trend)
             for r in comparisons.readmission_period_change(df).collect()}
    assert found == {("m", d[0], d[1]): (None, "No earlier period"), ("m", d[0], d[2]): (D("1.1"), "Unchanged"),
                     ("m", d[1], d[2]): (D("1.1"), "Improved"), ("n", d[1], d[2]): (None, "No earlier period")}


def test_value_counts_and_orphan_reasons(spark):
    flags = ", ".join(f"{c} boolean" for c in comparisons.PROFILED[1:])
    rows = [("01", True, False, None, True, True, None, "7", "k1"), ("01", True, False, None, True, True, None, "7", "k1"),
            (None, False, False, None, True, True, None, "8", "k2"), ("1", False, False, None, True, True, "h", "9", "k3")]
    df = spark.createDataFrame(rows, f"drg_code string, {flags}, hospital_key string, hospital_id string, charge_key string")
    found = {(r.column_name, r.value): (r.value_count, r.share) for r in comparisons.profile_value_counts(df).collect()}
    assert found["drg_code", "01"] == (2, 0.5) and found["drg_code", None] == (1, 0.25)
    assert found[comparisons.PROFILED[3], None] == (4, 1.0)
    hospitals = spark.createDataFrame([("007",), ("9",)], "facility_id string")
    past = spark.createDataFrame([("8",), ("7",)], "facility_id string")
    out = {r.reason: (r.hospitals, r.charge_records) for r in comparisons.orphan_source_summary(df, hospitals, past).collect()}
    assert out == {"listed": (0, 0), "leading zeros lost": (1, 1), "listed earlier": (1, 1), "never listed": (0, 0)}
