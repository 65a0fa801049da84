"""Hospital metrics and analyses over invented rows with ties, repeats and NULLs; results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from carelake.plans import metrics


def close(row, expected):
    """Whether a row has the expected values, floating-point numbers within rounding."""
    return len(row) == len(expected) and all(
        b == pytest.approx(a) if isinstance(a, float) and b is not None else a == b for a, b in zip(row, expected))


def test_hospital_and_state_costs(spark):
    rows = [("a", "A", "MA", "1", 10, D(100), D(50), D(40))] * 2 + [
        ("a", "A", "MA", "2", 5, D(400), D(80), None), ("a", "A2", "MA", "1", 1, D(10), D(10), D(10)),
        ("b", "B", None, "1", 3, D(20), D(10), D(0)), ("b", "B", None, "1", 9, D(20), D(0), D(5)), ("b", "B", None, "1", 9, None, D(1), D(5))]
    charges = spark.createDataFrame(rows, "hospital_id string, hospital_name string, state_abbreviation string, drg_code string, "
                                          "total_discharges bigint, avg_covered_charges decimal(18,2), avg_total_payment decimal(18,2), "
                                          "avg_medicare_payment decimal(18,2)")
    totals = metrics.hospital_cost_totals(charges)
    found = {r.hospital_name: tuple(r)[3:] for r in totals.collect()}
    assert set(found) == {"A", "A2", "B"}
    assert close(found["A"], (25, D(4000), D(1400), D(800), 2, 200.0, 60.0, 40.0, 5.0, 800 / 1400))
    assert close(found["A2"], (1, D(10), D(10), D(10), 1, 10.0, 10.0, 10.0, 1.0, 1.0))
    assert close(found["B"], (3, D(60), D(30), D(0), 1, 20.0, 10.0, 0.0, None, 0.0))
    states = {r.state_abbreviation: tuple(r)[1:] for r in metrics.state_cost_statistics(totals).collect()}
    assert close(states["MA"], (2, 13.0, 288 ** 0.5, 105.0, 35.0, 105.0, 35.0))
    assert close(states[None], (1, 3.0, None, 20.0, 10.0, 20.0, 10.0))


def test_cost_ranks_and_neighbours(spark):
    volumes = {"h1": ("MA", 100, 10.0), "h2": ("MA", 100, 30.0), "h3": ("MA", 50, 20.0), "h4": ("VT", 200, 30.0), "h5": ("NH", 10, 40.0)}
    totals = spark.createDataFrame(
        [(h, h.upper(), s, n, D(1), D(1), D(1), 1, c, c, c, None, None) for h, (s, n, c) in volumes.items()],
        "hospital_id string, hospital_name string, state_abbreviation string, total_hospital_discharges bigint, "
        "total_covered_charges decimal(38,2), total_payments decimal(38,2), total_medicare_payments decimal(38,2), distinct_drg_count bigint, "
        "avg_charge_per_drg double, avg_payment_per_drg double, avg_medicare_payment_per_drg double, markup_ratio double, "
        "medicare_payment_ratio double")
    found = metrics.int_hospital_cost_metrics(totals, metrics.state_cost_statistics(totals))
    ranks = {r.hospital_id: tuple(r)[1:] for r in found.select(
        "hospital_id", "rank_by_volume", "rank_by_avg_charge", "state_volume_rank", "charge_percentile_decile",
        "payment_percentile_quartile", "running_total_discharges", "state_running_total_discharges", "state_hospital_count").collect()}
    assert ranks == {"h1": (2, 4, 1, 1, 1, 400, 200, 3), "h2": (2, 2, 2, 3, 2, 400, 200, 3), "h3": (4, 3, 3, 2, 1, 450, 250, 3),
                     "h4": (1, 2, 1, 4, 3, 200, 200, 1), "h5": (5, 1, 1, 5, 4, 460, 10, 1)}
    near = {r.hospital_id: tuple(r)[1:] for r in found.select(
        "hospital_id", "charge_z_score", "state_top_charge", "state_bottom_charge", "prev_hospital_charge", "next_hospital_charge").collect()}
    assert near == {"h1": (-1.0, 10.0, 20.0, None, 30.0), "h2": (1.0, 10.0, 20.0, 10.0, 20.0), "h3": (0.0, 10.0, 20.0, 30.0, None),
                    "h4": (None, 30.0, 30.0, None, None), "h5": (None, 40.0, 40.0, None, None)}


def test_readmission_totals_and_ranks(spark):
    rows = [("a", "A", "MA", "m", 10, 2, D(1), D(5), D(6))] * 2 + [
        ("a", "A", "MA", "n", 30, None, D(2), None, D(8)), ("a", "A", "MA", "o", 0, 1, D(9), D(9), D(9)),
        ("a", "A", "MA", "p", 5, 1, None, D(9), D(9)), ("b", "B", "MA", "m", 20, 1, D(1), D(1), D(1)),
        ("c", "C", "MA", "m", 5, 1, D(1), D(1), D(1)), ("d", "D", "VT", "m", 100, 9, D("0.5"), D(1), D(1))]
    staged = spark.createDataFrame(rows, "facility_id string, facility_name string, state string, measure_name string, "
                                         "number_of_discharges bigint, number_of_readmissions bigint, excess_readmission_ratio decimal(10,4), "
                                         "predicted_readmission_rate decimal(10,4), expected_readmission_rate decimal(10,4)")
    totals = metrics.hospital_readmission_totals(staged)
    assert close(tuple(totals.where("facility_id = 'a'").first())[3:], (2, 50, 4, 4 / 3, 5.0, 20 / 3, 1.6))
    states = metrics.state_readmission_statistics(totals)
    assert close(tuple(states.where("state = 'MA'").first())[1:], (3, 10 / 9, 27 ** -0.5, 1.0))
    found = {r.facility_id: tuple(r)[1:] for r in metrics.int_readmission_analysis(totals, states).select(
        "facility_id", "rank_best_performance", "rank_worst_performance", "state_rank", "performance_quintile", "performance_decile",
        "running_total_discharges", "state_best_ratio", "state_worst_ratio", "performance_z_score").collect()}
    assert close(found["a"], (4, 1, 3, 4, 4, 175, 1.0, 4 / 3, (2 / 9) * 27 ** 0.5))
    assert found["b"][:6] == (2, 2, 1, 2, 2, 125) and found["c"][:6] == (2, 2, 2, 3, 3, 125)
    assert found["d"] == (1, 3, 1, 1, 1, 100, 0.5, 0.5, None)
