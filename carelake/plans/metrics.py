"""Intermediate hospital metrics: merged quality attributes, cost and readmission totals.

Global ranks, tiles and running totals come from
:mod:`carelake.operators.ordering` (range-partitioned, no single-task window).
Per-state statistics and first/last values are grouped aggregates joined back;
per-state row numbers, running totals and neighbours come from the same
global numbering, so one large state never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.aggregates import aggregate_with_percentiles, first_in
from carelake.operators.ordering import Numbering, add_numberings, null_safe_join
from carelake.operators.copies import mean

MERGED_QUALITY_COLUMNS = [
    "county", "hospital_type", "hospital_ownership", "hospital_overall_rating", "emergency_services",
    "facility_mort_measures", "mort_measures_better", "mort_measures_worse",
    "facility_safety_measures", "safety_measures_better", "safety_measures_worse",
    "facility_readm_measures", "readm_measures_better", "readm_measures_worse",
]


def int_charges_quality_merged(stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """Every staged charge with its hospital's quality attributes; charge identity and place win."""
    h = stg_hospitals.select(
        F.col("facility_id").alias("_h_id"), F.col("facility_name").alias("_h_name"),
        F.col("city").alias("_h_city"), F.col("state").alias("_h_state"), F.col("zip_code").alias("_h_zip"),
        *MERGED_QUALITY_COLUMNS)
    j = stg_charges.join(h, stg_charges["hospital_id"] == h["_h_id"], "left")
    return j.select(
        F.coalesce("hospital_id", "_h_id").alias("hospital_id"),
        F.coalesce("hospital_name", "_h_name").alias("hospital_name"),
        F.coalesce("city", "_h_city").alias("city"),
        F.coalesce("state_abbreviation", "_h_state").alias("state"),
        F.coalesce(stg_charges["zip_code"], F.col("_h_zip")).alias("zip_code"),
        "county", "ruca_code", "ruca_description", "drg_code", "drg_description", "total_discharges",
        "avg_covered_charges", "avg_total_payment", "avg_medicare_payment",
        *MERGED_QUALITY_COLUMNS[1:],
    )


def hospital_cost_totals(stg_charges: DataFrame) -> DataFrame:
    """Per (hospital id, name, state): discharges, weighted amounts, DRG count, means and ratios."""
    n = F.col("total_discharges")
    rows = stg_charges.where((n > 0) & (F.col("avg_covered_charges") > 0) & (F.col("avg_total_payment") > 0))
    agg = rows.groupBy("hospital_id", "hospital_name", "state_abbreviation").agg(
        F.sum(n).alias("total_hospital_discharges"),
        F.sum(F.col("avg_covered_charges") * n).cast("decimal(38,2)").alias("total_covered_charges"),
        F.sum(F.col("avg_total_payment") * n).cast("decimal(38,2)").alias("total_payments"),
        F.sum(F.col("avg_medicare_payment") * n).cast("decimal(38,2)").alias("total_medicare_payments"),
        F.count_distinct("drg_code").alias("distinct_drg_count"),
        mean("avg_covered_charges").alias("avg_charge_per_drg"),
        mean("avg_total_payment").alias("avg_payment_per_drg"),
        mean("avg_medicare_payment").alias("avg_medicare_payment_per_drg"),
    )
    return agg.select(
        "*",
        C.guarded_ratio("total_covered_charges", "total_medicare_payments").alias("markup_ratio"),
        C.guarded_ratio("total_medicare_payments", "total_payments").alias("medicare_payment_ratio"),
    )


def state_cost_statistics(totals: DataFrame) -> DataFrame:
    """Per state: hospital count, volume mean and deviation, per-DRG charge and payment spread."""
    out = aggregate_with_percentiles(totals, ["state_abbreviation"], [
        F.count(F.lit(1)).alias("hospital_count"),
        F.avg("total_hospital_discharges").alias("avg_state_discharges"),
        F.stddev_samp("total_hospital_discharges").alias("stddev_state_discharges"),
        F.avg("avg_charge_per_drg").alias("avg_state_charge_per_drg"),
        F.avg("avg_payment_per_drg").alias("avg_state_payment_per_drg"),
    ], {"median_state_charge": ("avg_charge_per_drg", 0.5), "median_state_payment": ("avg_payment_per_drg", 0.5)})
    return out.select("state_abbreviation", "hospital_count", "avg_state_discharges", "stddev_state_discharges",
                      "avg_state_charge_per_drg", "avg_state_payment_per_drg", "median_state_charge",
                      "median_state_payment")


def hospital_readmission_totals(stg_readmissions: DataFrame) -> DataFrame:
    """Per (facility id, name, state), over undeduplicated records with a ratio and discharges."""
    ratio = F.col("excess_readmission_ratio")
    dis = F.col("number_of_discharges")
    rows = stg_readmissions.where(ratio.isNotNull() & (dis > 0))
    return rows.groupBy("facility_id", "facility_name", "state").agg(
        F.count_distinct("measure_name").alias("measure_count"),
        F.sum(dis).alias("total_discharges"),
        F.sum("number_of_readmissions").alias("total_readmissions"),
        mean(ratio).alias("avg_excess_readmission_ratio"),
        mean("predicted_readmission_rate").alias("avg_predicted_rate"),
        mean("expected_readmission_rate").alias("avg_expected_rate"),
        F.try_divide(F.sum(ratio * dis).cast("double"), F.sum(dis).cast("double")).alias("weighted_excess_ratio"),
    )


def state_readmission_statistics(totals: DataFrame) -> DataFrame:
    """Per state: count, mean, sample deviation and median of hospitals' mean excess ratio."""
    r = "avg_excess_readmission_ratio"
    out = aggregate_with_percentiles(totals, ["state"], [
        F.count(F.lit(1)).alias("state_hospital_count"),
        F.avg(r).alias("state_avg_excess_ratio"),
        F.stddev_samp(r).alias("state_stddev_excess_ratio"),
    ], {"state_median_excess_ratio": (r, 0.5)})
    return out.select(
        "state", "state_hospital_count", "state_avg_excess_ratio", "state_stddev_excess_ratio",
        "state_median_excess_ratio")


def int_hospital_cost_metrics(totals: DataFrame, state_stats: DataFrame) -> DataFrame:
    """Cost totals with state statistics, global ranks and tiles, and per-state windows."""
    vol, charge = "total_hospital_discharges", "avg_charge_per_drg"
    s = state_stats.withColumnRenamed("hospital_count", "state_hospital_count") \
        .withColumnRenamed("state_abbreviation", "_s_state")
    out = add_numberings(totals, ["hospital_id", "hospital_name", "state_abbreviation"], [
        Numbering(charge, ntiles={"charge_percentile_decile": 10}),
        Numbering("avg_payment_per_drg", ntiles={"payment_percentile_quartile": 4}),
        Numbering(charge, ascending=False, dense_rank="rank_by_avg_charge"),
        Numbering(vol, ascending=False, rank="rank_by_volume", running_sum=("running_total_discharges", vol)),
        Numbering(vol, ascending=False, group="state_abbreviation", row_number="state_volume_rank",
                  running_sum=("state_running_total_discharges", vol), previous=("prev_hospital_charge", charge),
                  following=("next_hospital_charge", charge))])
    out = out.join(s, out["state_abbreviation"] == s["_s_state"], "left").drop("_s_state")
    # Per-state statistics and the first/last hospital by volume are grouped
    # aggregates (combined map-side), joined back on the state.
    by_volume = F.struct(*first_in(F.col(vol), F.col("hospital_id"), F.col("hospital_name"),
                                   descending=[True, False, False]))
    per_state = totals.groupBy("state_abbreviation").agg(
        F.avg(charge).alias("state_avg_charge_window"),
        F.stddev_samp(charge).alias("state_stddev_charge_window"),
        F.min_by(charge, by_volume).alias("state_top_charge"),
        F.max_by(charge, by_volume).alias("state_bottom_charge"),
    )
    out = null_safe_join(out, per_state, ["state_abbreviation"], "left")
    mean_w, sd_w = F.col("state_avg_charge_window"), F.col("state_stddev_charge_window")
    out = out.withColumn("charge_z_score", F.when(sd_w > 0, (F.col(charge) - mean_w) / sd_w)) \
        .withColumn("state_volume_rank", F.col("state_volume_rank").cast("int")) \
        .withColumn("state_running_total_discharges", F.col("state_running_total_discharges").cast("bigint"))
    return out.select(
        "hospital_id", "hospital_name", "state_abbreviation", vol, "total_covered_charges", "total_payments",
        "total_medicare_payments", "distinct_drg_count", charge, "avg_payment_per_drg",
        "avg_medicare_payment_per_drg", "markup_ratio", "medicare_payment_ratio", "state_hospital_count",
        "avg_state_discharges", "stddev_state_discharges", "avg_state_charge_per_drg", "avg_state_payment_per_drg",
        "median_state_charge", "median_state_payment",
        *[F.col(c).cast("int").alias(c) for c in ("rank_by_volume", "rank_by_avg_charge")],
        "state_volume_rank", "charge_percentile_decile", "payment_percentile_quartile",
        "state_avg_charge_window", "state_stddev_charge_window", "charge_z_score",
        F.col("running_total_discharges").cast("bigint").alias("running_total_discharges"),
        "state_running_total_discharges", "state_top_charge", "state_bottom_charge", "prev_hospital_charge",
        "next_hospital_charge",
    )


def int_readmission_analysis(totals: DataFrame, state_stats: DataFrame) -> DataFrame:
    """Readmission totals with state statistics, global ranks and tiles, and per-state windows."""
    r = "avg_excess_readmission_ratio"
    s = state_stats.withColumnRenamed("state", "_s_state")
    out = add_numberings(totals, ["facility_id", "facility_name", "state"], [
        Numbering(r, ntiles={"performance_quintile": 5, "performance_decile": 10}, rank="rank_best_performance",
                  running_sum=("running_total_discharges", "total_discharges")),
        Numbering(r, ascending=False, dense_rank="rank_worst_performance"),
        Numbering(r, group="state", row_number="state_rank")])
    out = out.join(s, out["state"] == s["_s_state"], "left").drop("_s_state")
    per_state = totals.groupBy("state").agg(
        F.avg(r).alias("state_avg_window"),
        F.stddev_samp(r).alias("state_stddev_window"),
        F.min(r).alias("state_best_ratio"),
        F.max(r).alias("state_worst_ratio"),
    )
    out = null_safe_join(out, per_state, ["state"], "left")
    mean_w, sd_w = F.col("state_avg_window"), F.col("state_stddev_window")
    out = out.withColumn("performance_z_score", F.when(sd_w > 0, (F.col(r) - mean_w) / sd_w)) \
        .withColumn("state_rank", F.col("state_rank").cast("int"))
    return out.select(
        "facility_id", "facility_name", "state", "measure_count", "total_discharges", "total_readmissions", r,
        "avg_predicted_rate", "avg_expected_rate", "weighted_excess_ratio", "state_hospital_count",
        "state_avg_excess_ratio", "state_stddev_excess_ratio", "state_median_excess_ratio",
        *[F.col(c).cast("int").alias(c) for c in ("rank_best_performance", "rank_worst_performance")],
        "state_rank", "performance_quintile",
        "performance_decile", "state_avg_window", "state_stddev_window", "performance_z_score",
        F.col("running_total_discharges").cast("bigint").alias("running_total_discharges"),
        "state_best_ratio", "state_worst_ratio",
    )
