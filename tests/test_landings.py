"""CSV landings parsed by Spark against Python's csv module, and the snapshot job against the replay."""

from __future__ import annotations

import contextlib
import csv
import io
import re

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import history, staging
from carelake.plans.marts import shared_marts
from carelake.sources import landings, raw, schemas

TOKENS = {"NULL", "null", ""}


def brute_force(rows):
    """Parse every landed line with the csv module, then trim, map NULL tokens and apply widths."""
    names = schemas.raw_columns("hospital_general_info")
    widths = schemas.widths("hospital_general_info")
    out = []
    for r in rows:
        if r.line_number == 1 or not r.line.strip():
            continue
        fields = next(csv.reader([r.line], quotechar='"', doublequote=True))
        fields = (fields + [None] * len(names))[:len(names)]
        trimmed = [None if f is None else f.strip(" ") for f in fields]
        if any(v is not None and len(v) > widths[n] for n, v in zip(names, trimmed)):
            continue
        out.append(tuple(None if v is None or v in TOKENS else v for v in trimmed) + (r._source_file, r.line_number))
    return sorted(out, key=str)


def test_landings_parse_like_the_csv_module(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/hospital_info_landings.parquet")
    ours = landings.ingest_hospital_landings(lines)
    got = sorted((tuple(r[c] for c in schemas.raw_columns("hospital_general_info")) + (r._source_file, r.line_number)
                  for r in ours.collect()), key=str)
    assert got == brute_force(lines.collect())


def test_snapshot_job_equals_one_pass_replay(spark, small_dir):
    snap = jobs.snapshot_hospitals(spark, small_dir)
    earlier = landings.ingest_hospital_landings(
        spark.read.parquet(f"{small_dir}/hospital_info_landings.parquet")).drop("line_number")
    latest = shared_marts(spark, small_dir).loaded("hospital_general_info")
    rows = history.staged_landing_rows(earlier.unionByName(latest))
    replay = history.replay_snapshot(rows, rows.select("landed_at"))
    cols = history.VERSION_COLUMNS
    assert snap.select(*cols).exceptAll(replay.select(*cols)).count() == 0
    assert replay.select(*cols).exceptAll(snap.select(*cols)).count() == 0
    # At most one open version per hospital.
    assert snap.where(F.col("valid_to").isNull()).groupBy("facility_id").count().where("count > 1").count() == 0


def test_a_line_is_parsed_once_however_many_columns_are_checked(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/hospital_info_landings.parquet")
    plan = landings.ingest_hospital_landings(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_csv") + plan.lower().count("csvtostructs") == 1


def largest_method(df):
    """Bytes of the largest method that Spark generates for a query; the JVM never compiles those above 8,000."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue()))


def test_staging_of_landed_charges_can_be_compiled(spark, scratch):
    names = schemas.raw_columns("ipps_charges") + schemas.LANDING_COLUMNS
    spark.range(1).select(*[F.lit("1").alias(c) for c in names]).write.parquet(f"{scratch}/ipps_charges.parquet")  # made up
    loaded = raw.load_dataset(raw.read_landed(spark, scratch, "ipps_charges"), "ipps_charges")
    assert largest_method(staging.stg_ipps_charges(loaded, keep=["_source_file"])) <= 8000


def test_parsing_of_landed_hospitals_can_be_compiled(spark, scratch):
    spark.range(2, 3).select(F.col("id").alias("line_number"), F.lit("1,Made Up Hospital").alias("line"), F.lit("a.csv").alias(
        "_source_file"), F.current_timestamp().alias("_loaded_at")).write.parquet(f"{scratch}/lines")
    assert largest_method(landings.ingest_hospital_landings(spark.read.parquet(f"{scratch}/lines"))) <= 8000


def test_loading_of_the_hospital_file_can_be_compiled(spark, scratch):
    ds = "hospital_general_info"
    names = schemas.raw_columns(ds) + schemas.LANDING_COLUMNS
    spark.range(1).select(*[F.lit(" 1 ").alias(c) for c in names]).write.parquet(f"{scratch}/{ds}.parquet")  # made up
    loaded = raw.load_dataset(raw.read_landed(spark, scratch, ds), ds)
    assert largest_method(loaded) <= 8000
    assert set(loaded.drop(*schemas.LANDING_COLUMNS).first()) == {"1"}
