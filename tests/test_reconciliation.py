"""Landings and unlisted hospitals on invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from carelake.plans import reconciliation as rec

DAYS = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]


def test_landings_tell_new_unchanged_and_revised_keys(spark):
    rows = [("a", None, "1", DAYS[0]), ("a", None, "1", DAYS[0]), ("b", "x", None, DAYS[0]), ("c", "x", "1", DAYS[0]),
            ("c", "x", "2", DAYS[0]),
            ("a", None, "1", DAYS[1]), ("b", None, "x", DAYS[1]), ("c", "x", "2", DAYS[1]), (None, "x", "2", DAYS[1]),
            ("c", "x", "2", DAYS[2]), ("c", "x", "1", DAYS[2]), ("b", "x", None, DAYS[2]), (None, "x", "2", DAYS[2])]
    staged = spark.createDataFrame(rows, "id string, p string, q string, _loaded_at timestamp")
    keys = rec.landed_keys(staged, ["id"])
    found = {r.loaded_at: tuple(r)[2:] for r in rec.landing_changes(keys, "things").collect()}
    assert found == {DAYS[0]: (5, 1, 3, 0, 0), DAYS[1]: (4, 0, 1, 1, 2), DAYS[2]: (4, 0, 0, 1, 2)}
    revised = {tuple(r) for r in rec.revised_records(staged, keys, ["id"]).where("id = 'b'").collect()}
    assert revised == {(DAYS[1], "earlier", DAYS[0], "b", "x", None), (DAYS[1], "new", DAYS[1], "b", None, "x"),
                       (DAYS[2], "earlier", DAYS[1], "b", None, "x"), (DAYS[2], "new", DAYS[2], "b", "x", None)}
    assert rec.landing_changes(rec.landed_keys(staged.limit(0), ["id"]), "things").count() == 0


def test_surest_evidence_finds_the_hospital(spark):
    listed = [("007", "MA", "02138", "1 Main St", "General"), ("20", "MA", "02138", "2 Main  st", "Mercy"),
              ("21", "MA", "02138", "2 main St", "Hope"), ("22", "VT", "05001", None, " saint  JOHN "), ("99", "MA", "1", "x", "y")]
    past = [("8", "MA", "02138", "9 Elm St", "Old"), (None, "NH", "03031", "5 Oak St", "Nameless")]
    charges = [("7", "MA", "02138", "2 Main St", "Other"), ("8", "MA", "02138", "1 Main St", "General"),
               ("A", "MA", "02138", "2 MAIN ST", "General"), ("A", "MA", "02138", "2 MAIN ST", "General"),
               ("B", "VT", "05001", None, "Saint John"), ("B", "VT", "05001", "new", "Saint John"), ("C", "VT", "05001", None, "Sáint John"),
               ("D", "NH", "03031", "5 Oak St", "Nameless"), ("99", "MA", "1", "x", "y")]
    hospital = "facility_id string, state string, zip_code string, address string, facility_name string"
    hospitals, earlier = spark.createDataFrame(listed, hospital), spark.createDataFrame(past, hospital)
    rows = spark.createDataFrame(charges, "hospital_id string, state_abbreviation string, zip_code string, street_address string, "
                                          "hospital_name string")
    matches = rec.orphan_matches(rows, hospitals, earlier)
    found = {r.hospital_id: tuple(r)[1:] for r in rec.resolve_orphan_hospitals(matches, rows, hospitals).collect()}
    assert found == {"7": ("leading zeros", 1, "007", True, 1), "8": ("same id", 1, "8", False, 1),
                     "A": ("address", 2, None, False, 1), "B": ("name", 1, "22", True, 2),
                     "C": ("none", 0, None, False, 1), "D": ("none", 0, None, False, 1)}
    assert {r.facility_id for r in matches.where("hospital_id = 'A'").collect()} == {"20", "21"}
