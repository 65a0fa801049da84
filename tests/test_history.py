"""Type-2 hospital history: batch replay, incremental apply and the queries over them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import history
from carelake.sources import raw

T1, T2, T3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
SCHEMA = ("facility_id string, facility_name string, state string, telephone_number string, "
          "hospital_ownership string, hospital_overall_rating bigint, emergency_services string, landed_at timestamp")

# Invented hospitals: A's rating goes NULL -> 3, B changes only its phone,
# C leaves in the second landing and returns in the third, D arrives late.
ROWS = [
    ("A", "Alpha", "MA", "1", "Government", None, "Yes", T1),
    ("B", "Beta", "MA", "2", "Proprietary", 4, "No", T1),
    ("C", "Gamma", "NY", "3", "Tribal", 2, "Yes", T1),
    ("A", "Alpha", "MA", "1", "Government", 3, "Yes", T2),
    ("B", "Beta", "MA", "9", "Proprietary", 4, "No", T2),
    ("A", "Alpha", "MA", "1", "Government", 3, "Yes", T3),
    ("B", "Beta", "MA", "9", "Proprietary", 4, "No", T3),
    ("C", "Gamma", "NY", "3", "Tribal", 2, "Yes", T3),
    ("D", "Delta", "CA", "4", "Physician", 5, None, T3),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def versions(df):
    return sorted((r.facility_id, r.valid_from, r.valid_to, r.hospital_overall_rating, r.telephone_number)
                  for r in df.collect())


def test_replay_tracks_changes_gaps_and_returns(rows):
    v = versions(history.replay_snapshot(rows, rows.select("landed_at")))
    assert v == [
        ("A", T1, T2, None, "1"), ("A", T2, None, 3, "1"),
        ("B", T1, None, 4, "2"),
        ("C", T1, T2, 2, "3"), ("C", T3, None, 2, "3"),
        ("D", T3, None, 5, "4"),
    ]


def test_incremental_apply_equals_replay_and_is_idempotent(spark, rows, scratch):
    store = history.SnapshotStore(spark, f"{scratch}/snap")
    for t in (T1, T2, T3):
        store.apply(rows.where(F.col("landed_at") == F.lit(t)), t)
    again = store.apply(rows.where(F.col("landed_at") == F.lit(T3)), T3)
    assert versions(again) == versions(history.replay_snapshot(rows, rows.select("landed_at")))
    with pytest.raises(ValueError):
        store.apply(rows.where(F.col("landed_at") == F.lit(T1)), T1)
    assert len(store.states()) == 3


def test_conflicting_records_are_refused(spark, scratch):
    bad = spark.createDataFrame([("A", "Alpha", "MA", "1", "Government", 1, "Yes", T1),
                                 ("A", "Alpha", "MA", "1", "Government", 2, "Yes", T1)], SCHEMA)
    with pytest.raises(history.LandingConflict):
        history.SnapshotStore(spark, f"{scratch}/snap").apply(bad, T1)


def test_versions_never_overlap_and_one_is_current(rows):
    dim = history.dim_hospitals_history(history.replay_snapshot(rows, rows.select("landed_at"))).collect()
    by_id = {}
    for r in dim:
        by_id.setdefault(r.facility_id, []).append(r)
    for rs in by_id.values():
        rs.sort(key=lambda r: r.valid_from)
        assert sum(r.is_current for r in rs) <= 1
        for a, b in zip(rs, rs[1:]):
            assert a.valid_to <= b.valid_from
    assert not any(r.is_current for r in by_id["C"][:1])


def test_as_of_is_half_open(rows):
    snap = history.replay_snapshot(rows, rows.select("landed_at"))
    at_t2 = {r.facility_id: r.hospital_overall_rating for r in history.snapshot_as_of(snap, T2).collect()}
    assert at_t2 == {"A": 3, "B": 4}
    assert history.snapshot_as_of(snap, dt.datetime(2024, 1, 1)).count() == 0


def test_change_counts(rows):
    snap = history.replay_snapshot(rows, rows.select("landed_at"))
    got = {r.loaded_at: (r.opened, r.new_keys, r.changed, r.returned, r.closed_only)
           for r in history.snapshot_change_counts(snap, rows.select("landed_at")).collect()}
    assert got[T1] == (3, 3, 0, 0, 0)
    assert got[T2] == (1, 0, 1, 0, 1)
    assert got[T3] == (2, 1, 0, 1, 0)


def test_differences_name_the_history_that_has_the_version(rows):
    replayed = history.replay_snapshot(rows, rows.select("landed_at"))
    assert history.version_differences(replayed, replayed).count() == 0
    less = history.version_differences(replayed, replayed.where("facility_id <> 'D'"))
    assert [(r.facility_id, r.only_in) for r in less.collect()] == [("D", "replay")]


def test_replay_equals_the_stored_snapshot(spark, small_dir):
    replayed = jobs.hospitals_snapshot_replay(spark, small_dir)
    assert replayed.count() > 0
    assert history.version_differences(replayed, jobs.snapshot_hospitals(spark, small_dir)).count() == 0


def test_a_landing_writes_only_the_buckets_it_changes(spark, rows, scratch):
    """Twenty invented hospitals; the second landing changes one rating and closes one hospital."""
    store = history.SnapshotStore(spark, f"{scratch}/snap", buckets=8)
    ids = [f"H{i}" for i in range(20)]
    first = [(i, "Name", "MA", "1", "Tribal", 3, "Yes", T1) for i in ids]
    second = [(i, "Name", "MA", "2", "Tribal", 5 if i == "H7" else 3, "Yes", T2) for i in ids if i != "H9"]
    store.apply(spark.createDataFrame(first, SCHEMA), T1)
    after = {r.facility_id: r for r in store.apply(spark.createDataFrame(second, SCHEMA), T2).where("valid_to is null").collect()}
    assert sorted(after) == sorted(set(ids) - {"H9"}) and after["H7"].hospital_overall_rating == 5
    assert store.latest().count() == 21
    touched = spark.createDataFrame([("H7",), ("H9",)], "facility_id string").select(store.open.bucket).distinct().count()
    written = [d for d in os.listdir(f"{scratch}/snap/open/rows/{store.states()[-1]}") if d.startswith("bucket=")]
    assert 1 <= len(written) <= touched
    assert spark.read.parquet(f"{scratch}/snap/closed/{store.states()[-1]}").count() == 2


def test_records_that_differ_in_any_column_are_a_conflict(spark, small_dir):
    loaded = raw.load_dataset(raw.read_landed(spark, small_dir, "hospital_general_info"), "hospital_general_info")
    one = loaded.where("facility_id is not null").orderBy("facility_id").limit(1).localCheckpoint()
    twice = history.staged_landing_rows(one.union(one), check=False)
    assert twice.count() == 1 and history.conflicting_landings(twice).count() == 0
    other = one.withColumn("address", F.lit("1 Made Up Street"))
    assert history.conflicting_landings(history.staged_landing_rows(one.union(other), check=False)).count() == 1
