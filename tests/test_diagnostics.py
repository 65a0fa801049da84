"""The sample of records, on invented tables with ties and missing values."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.plans.diagnostics import sample_rows
from carelake.sources import schemas


def test_sample_rows_are_in_a_fixed_order(spark):
    columns = schemas.raw_columns("readmissions")
    records = [("f2", "01", "B"), ("f1", "02", "B"), (None, "00", "A"), ("f1", "02", "A"), ("f1", None, "C"), ("f1", "01", None)]
    rows = [tuple({"facility_id": i, "facility_name": n}.get(c) for c in columns) + (f,) for f, i, n in records]
    loaded = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*columns, "_source_file"])).repartition(4)
    fact = spark.createDataFrame([("c2", "h", "g", "d"), ("c3", None, "g", None), ("c1", None, None, "d"), ("c1", None, "g", "d")],
                                 "charge_key string, hospital_key string, geography_key string, drg_key string")
    got = sample_rows({"readmissions": loaded}, fact, per_table=4, orphans=2).orderBy("source", "position")
    blank = "|" * (len(columns) - 2)
    assert columns[:2] == ["facility_name", "facility_id"]
    assert [tuple(r) for r in got.collect()] == [
        ("fct_inpatient_charges", 1, "c1||g|d"), ("fct_inpatient_charges", 2, "c1|||d"),
        *[("readmissions", n + 1, record + blank) for n, record in enumerate(["|01", "A|02", "B|02", "C|"])]]
    assert got.where(F.col("record").isNull()).count() == 0
