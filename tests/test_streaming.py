"""Streams resume from their checkpoint: a stop between landings neither loses nor repeats a file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from carelake import jobs
from carelake.sources.bronze import published_versions
from carelake.streaming import landings as stream


def land(spark, small_dir, dataset, folder, start, upto):
    """Write landings ``start`` to ``upto`` (exclusive) of a table, one folder each, oldest first."""
    table = spark.read.parquet(f"{small_dir}/{dataset}.parquet")
    times = sorted(r["_loaded_at"] for r in table.select("_loaded_at").distinct().collect())
    for i, t in list(enumerate(times))[start:upto]:
        table.where(F.col("_loaded_at") == F.lit(t)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/landing-{i:03d}")
    return len(times)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_charge_stream_restarts_without_loss_or_repeat(spark, small_dir, scratch):
    n = land(spark, small_dir, "ipps_charges", f"{scratch}/landed", 0, 1)
    out, ck = f"{scratch}/staged", f"{scratch}/ck"
    first = stream.stream_charge_landings(spark, f"{scratch}/landed/landing-*", out, ck).count()
    land(spark, small_dir, "ipps_charges", f"{scratch}/landed", 1, n)
    final = stream.stream_charge_landings(spark, f"{scratch}/landed/landing-*", out, ck)
    again = stream.stream_charge_landings(spark, f"{scratch}/landed/landing-*", out, ck)
    assert 0 < first < final.count() == again.count()
    assert same(final.drop("_source_file"), jobs.stg_ipps_charges(spark, small_dir))


def test_dedupe_stream_restarts_to_the_batch_result(spark, small_dir, scratch):
    n = land(spark, small_dir, "readmissions", f"{scratch}/landed", 0, 1)
    out, ck = f"{scratch}/best", f"{scratch}/ck"
    stream.stream_readmission_dedupe(spark, f"{scratch}/landed/landing-*", out, ck)
    land(spark, small_dir, "readmissions", f"{scratch}/landed", 1, n)
    final = stream.stream_readmission_dedupe(spark, f"{scratch}/landed/landing-*", out, ck)
    assert same(final, jobs.dedupe_readmissions(spark, small_dir))


def test_a_landing_of_many_files_is_one_batch(spark, small_dir, scratch):
    table = spark.read.parquet(f"{small_dir}/readmissions.parquet")
    for i, part in enumerate(table.randomSplit([0.5, 0.5], seed=1)):
        part.repartition(6).write.parquet(f"{scratch}/landed/landing-{i}")
        best = stream.stream_readmission_dedupe(spark, f"{scratch}/landed/landing-*", f"{scratch}/best", f"{scratch}/ck")
        assert len(published_versions(spark, f"{scratch}/best/lists")) == i + 1
    assert same(best, jobs.dedupe_readmissions(spark, small_dir))


def land_in_parts(spark, small_dir, folder, files):
    """Write all charges as one landing of several files."""
    spark.read.parquet(f"{small_dir}/ipps_charges.parquet").repartition(files).write.parquet(f"{folder}/landing-0")


def test_state_totals_take_a_landing_of_many_files_at_once(spark, small_dir, scratch):
    land_in_parts(spark, small_dir, f"{scratch}/landed", 6)
    totals = stream.stream_state_charge_totals(spark, f"{scratch}/landed/landing-*", f"{scratch}/totals", f"{scratch}/ck")
    assert len(published_versions(spark, f"{scratch}/totals/lists")) == 1
    staged = jobs.stg_ipps_charges(spark, small_dir).where("total_discharges > 0")
    assert same(totals.select("state_abbreviation", "charge_rows"), staged.groupBy("state_abbreviation").count())


def test_charge_landing_of_many_files_is_appended_at_once(spark, small_dir, scratch):
    land_in_parts(spark, small_dir, f"{scratch}/landed", 6)
    staged = stream.stream_charge_landings(spark, f"{scratch}/landed/landing-*", f"{scratch}/staged", f"{scratch}/ck")
    batches = [p.name for p in Path(f"{scratch}/ck/commits").iterdir() if p.name.isdigit()]
    assert batches == ["0"]
    assert same(staged.drop("_source_file"), jobs.stg_ipps_charges(spark, small_dir))
