"""CSV landings read by position, and the published star schema."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Row

from carelake import jobs
from carelake.plans.marts import Marts
from carelake.sources import bronze, raw, schemas


def test_csv_landing_reads_by_position(spark, scratch):
    cols = schemas.raw_columns("readmissions")
    header = ",".join(c.replace("_", " ").title() for c in cols)
    # Invented records: a quoted name with a comma and doubled quotes, a short row and a long row.
    lines = [
        header,
        '"CEDAR ""NORTH"", LLC",0100000001,MA,READM-30-AMI-HRRP,25,,1.0100,15.1,14.9,4,07/01/2020,06/30/2023',
        "SHORT ROW,0100000002,NY",
        "LONG ROW,0100000003,CA,READM-30-HF-HRRP,30,,0.9,14,15,3,7/1/2020,06/30/2023,extra,extra",
    ]
    path = os.path.join(scratch, "readmissions.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = raw.read_landed_csv(spark, path, "readmissions", loaded_at=dt.datetime(2024, 4, 1))
    rows = {r.facility_id: r for r in df.collect()}
    assert rows["0100000001"].facility_name == 'CEDAR "NORTH", LLC'
    assert rows["0100000002"].measure_name is None and rows["0100000002"].state == "NY"
    assert rows["0100000003"].end_date == "06/30/2023"
    assert all(r._source_file.endswith("readmissions.csv") for r in rows.values())
    assert all(r._loaded_at == dt.datetime(2024, 4, 1) for r in rows.values())


def test_readers_keep_to_one_set_of_tables_during_a_build(spark, scratch):
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    for version, df in (("v=1", one), ("v=2", two)):
        bronze.publish(df, scratch, "marts", "a", version)
        if version == "v=2":  # half of the second build is written
            assert bronze.read_published(spark, scratch, "marts", "a").first().n == 1
            before = bronze.current_versions(spark, scratch)
        bronze.publish(df, scratch, "marts", "b", version)
        bronze.release([Row(layer="marts", table_name=t, version=version) for t in "ab"], spark, scratch, version)
    assert [bronze.read_published(spark, scratch, "marts", t).first().n for t in "ab"] == [2, 2]
    assert [bronze.read_published(spark, scratch, "marts", t, before).first().n for t in "ab"] == [1, 1]


def test_reload_replaces_the_bronze_copy_and_writes_its_manifest_beside_it(spark, small_dir):
    counts = {r.dataset: r.rows_loaded for r in jobs.load_raw_tables(spark, small_dir).collect()}
    jobs.load_raw_tables(spark, small_dir)
    lake = Marts(spark, small_dir).lake  # what another application works out
    versions = bronze.current_versions(spark, lake)
    assert {layer for layer, _ in versions} == {"bronze", "quarantine"} and len(set(versions.values())) == 1
    assert {ds: bronze.read_published(spark, lake, "bronze", ds, versions).count() for ds in counts} == counts
    manifest = jobs.load_manifest(spark, small_dir)
    written = spark.read.schema(manifest.schema).json(f"{lake}/bronze/_manifest/{versions['bronze', 'readmissions']}")
    assert written.count() > 3 and sorted(map(str, written.collect())) == sorted(map(str, manifest.collect()))
    charges = jobs.land_bronze(spark, small_dir)
    assert charges.count() == counts["ipps_charges"] and "_source_file" not in charges.columns
    assert bronze.current_versions(spark, lake)["bronze", "ipps_charges"] > versions["bronze", "ipps_charges"]
    assert {r.data_layer for r in charges.select("data_layer").distinct().collect()} == {"bronze"}
