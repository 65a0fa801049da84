"""Price analyses over invented rows, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from carelake.plans import pricing

CHARGES = ("hospital_id string, drg_code string, total_discharges bigint, avg_covered_charges decimal(18,2), "
           "avg_total_payment decimal(18,2), avg_medicare_payment decimal(18,2), state_abbreviation string, ruca_code string")


def charge(hospital, drg, n, amount, state="MA", ruca="1", medicare=1):
    return (hospital, drg, n, amount and D(amount), D(2), medicare and D(medicare), state, ruca)


def test_outliers_are_far_from_the_quartiles_of_their_group(spark):
    rows = [charge(f"h{i}", "001", 1, a) for i, a in enumerate([100, 100, 200, 200, 400])]  # quartiles 100, 200, 200
    rows += [charge("high", "001", 1, 100_000), charge("high", "001", 1, 100_000), charge("low", "001", 1, 1)]
    rows += [charge("none", "001", 0, 10**7), charge("null", "001", 1, None), charge("alone", "002", 1, 5), charge("edge", "003", 1, 7)]
    found = {r.hospital_id: r for r in pricing.charge_outliers(spark.createDataFrame(rows, CHARGES)).collect()}
    assert {h: (r.direction, r.group_records) for h, r in found.items()} == {"high": ("high", 7), "low": ("low", 7)}
    assert found["high"].typical_charge == pytest.approx(200) and found["high"].times_typical == pytest.approx(500)
    assert pricing.charge_outliers(spark.createDataFrame([], CHARGES)).count() == 0


def test_pivot_cube_counts_every_row_once_in_each_subset(spark):
    rows = [charge("a", "001", 2, 10), charge("a", "001", 2, 10), charge("a", "001", 3, 20), charge("b", "001", 1, 50, None, "4.1"),
            charge("c", "500", 4, 5, medicare=None), charge("c", "500", 0, 5)]
    hospitals = spark.createDataFrame([("a", "Government"), ("a", "Government"), ("b", "Physician"), ("b", "Tribal")],
                                      "facility_id string, hospital_ownership string")
    cube = {tuple(r)[:4]: tuple(r)[4:] for r in pricing.charge_pivot_cube(spark.createDataFrame(rows, CHARGES), hospitals).collect()}
    everything = ("ALL",) * 4
    assert cube[everything] == (3, 4, 10, D(130), D(20))
    assert cube["MA", "ALL", "ALL", "ALL"] == (2, 3, 9, D(80), D(18))
    assert cube["Unknown", "ALL", "ALL", "ALL"] == (1, 1, 1, D(50), D(2))
    assert cube["ALL", "Government", "ALL", "ALL"] == (1, 2, 5, D(80), D(10))
    assert cube["ALL", "Unknown", "ALL", "ALL"] == (2, 2, 5, D(50), D(10))
    assert cube["MA", "Unknown", "ALL", "ALL"] == (1, 1, 4, None, D(8))
    for subset in range(16):
        kept = [bool(subset >> i & 1) for i in range(4)]
        assert sum(v[1] for k, v in cube.items() if [x != "ALL" for x in k] == kept) == 4


def test_payment_effects_explain_the_sum_of_every_group(spark):
    """Two-way table with known effects, a rating that nobody has, and one hospital whose records disagree."""
    index, hospitals = [], []
    for i, (kind, emergency, value) in enumerate([("Acute", "Yes", 1.0), ("Acute", "No", 1.2), ("Critical", "Yes", 1.5),
                                                  ("Critical", None, 0.9), ("Acute", "Yes", 1.4), ("Critical", "No", 1.1)]):
        index.append((f"h{i}", value))
        hospitals.append((f"h{i}", "Government", kind, None, emergency, "MA" if i % 2 else "XX"))
    index += [("split", 9.0), ("unlisted", 9.0), ("h9", None)]
    hospitals += [("split", "Government", "Acute", None, "Yes", "MA"), ("split", "Government", "Acute", 5, "Yes", "MA"), hospitals[0]]
    profiles = pricing.payment_profiles(
        spark.createDataFrame(index, "hospital_id string, payment_index double"),
        spark.createDataFrame(hospitals, "facility_id string, hospital_ownership string, hospital_type string, "
                                         "hospital_overall_rating bigint, emergency_services string, state string")).cache()
    effects = pricing.payment_effects(profiles)
    found = pricing.payment_drivers(profiles, effects).collect()
    assert sorted(r.hospital_id for r in found) == [f"h{i}" for i in range(6)]
    for attribute in pricing.PROFILE:
        for value in {r[attribute] for r in found}:
            own = [r for r in found if r[attribute] == value]
            assert sum(r.expected_index for r in own) == pytest.approx(sum(r.payment_index for r in own))
    assert all(r.relative_index == pytest.approx(r.payment_index / r.expected_index) for r in found)
    assert {(r.attribute, r.value): r.hospitals for r in effects.collect()}["emergency_services", None] == 1
    assert pricing.payment_drivers(profiles.limit(0), pricing.payment_effects(profiles.limit(0))).count() == 0
