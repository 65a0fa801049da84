"""Comparisons of hospitals with their own mix, their own past and the hospital file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.copies import copies, number

PROFILED = ("drg_code", "data_quality_flag_covered_charges_issue", "data_quality_flag_capped_charges",
            "data_quality_flag_capped_markup_ratio", "has_orphaned_hospital", "has_data_quality_issues")


def case_mix_payment_index(stg_charges: DataFrame) -> DataFrame:
    """Per hospital: payments, what its discharges would cost at each DRG's national mean, and their ratio.

    A record sent again unchanged counts once.  DRG means are joined as a small table of codes.
    """
    n, p = F.col("total_discharges"), F.col("avg_total_payment")
    rows = stg_charges.where((n > 0) & p.isNotNull()).select(
        "hospital_id", "drg_code", "total_discharges", "avg_total_payment").distinct()
    means = rows.groupBy("drg_code").agg((F.sum(n * p).cast("double") / F.sum(n)).alias("_mean"))
    return rows.join(means, "drg_code").groupBy("hospital_id").agg(
        F.count_distinct("drg_code").alias("drg_count"),
        F.sum(n).cast("bigint").alias("total_discharges"),
        F.sum(n * p).cast("decimal(38,2)").alias("actual_payments"),
        F.sum(n * F.col("_mean")).alias("expected_payments"),
    ).withColumn("payment_index", F.when(F.col("expected_payments") > 0, F.col("actual_payments").cast("double")
                                         / F.col("expected_payments")))


def readmission_period_change(deduped: DataFrame) -> DataFrame:
    """Each readmission ratio beside that of the hospital's previous period for the same measure."""
    ratio = F.col("excess_readmission_ratio")
    before = Window.partitionBy("facility_id", "measure_name").orderBy("end_date", "start_date")
    change = (ratio - F.col("previous_ratio")).cast("decimal(11,4)")
    return deduped.where("start_date is not null and end_date is not null").select(
        "facility_id", "measure_name", "start_date", "end_date", ratio.cast("decimal(10,4)").alias("excess_readmission_ratio"),
        F.lag("start_date").over(before).alias("previous_start_date"),
        F.lag("end_date").over(before).alias("previous_end_date"),
        F.lag(ratio.cast("decimal(10,4)")).over(before).alias("previous_ratio"),
    ).withColumn("ratio_change", change).withColumn(
        "trend", F.when(F.col("ratio_change") < 0, "Improved").when(F.col("ratio_change") > 0, "Worsened")
        .when(F.col("ratio_change") == 0, "Unchanged").otherwise("No earlier period"))


def profile_value_counts(charges: DataFrame) -> DataFrame:
    """How often each value of the low-cardinality columns of the charge fact occurs, NULL included."""
    values = charges.select(copies(charges).alias("_w"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in PROFILED])).alias("_v"))
    counts = values.groupBy("_v.column_name", "_v.value").agg(number(F.col("_w")).alias("value_count"))
    # Every column has as many values as the fact has rows; the window holds its distinct values only.
    rows = F.sum("value_count").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "value_count", (F.col("value_count") / rows).alias("share"))


def orphan_source_summary(charges: DataFrame, stg_hospitals: DataFrame, earlier: DataFrame) -> DataFrame:
    """Hospital ids of charges without a current hospital, tallied by why the hospital file lacks them."""
    def bare(c: str) -> Column:
        return F.regexp_replace(c, "^0+", "")

    orphans = charges.where("hospital_key is null and hospital_id is not null").groupBy("hospital_id").agg(
        F.count_distinct("charge_key").alias("records"))
    listed = stg_hospitals.select(F.col("facility_id").alias("hospital_id")).distinct().withColumn("_listed", F.lit(True))
    zeros = stg_hospitals.select(bare("facility_id").alias("_bare")).distinct().withColumn("_zeros", F.lit(True))
    past = earlier.select(F.col("facility_id").alias("hospital_id")).distinct().withColumn("_past", F.lit(True))
    found = (orphans.withColumn("_bare", bare("hospital_id")).join(listed, "hospital_id", "left")
             .join(zeros, "_bare", "left").join(past, "hospital_id", "left"))
    reason = (F.when(F.col("_listed"), "listed").when(F.col("_zeros"), "leading zeros lost")
              .when(F.col("_past"), "listed earlier").otherwise("never listed"))
    tally = found.select(reason.alias("reason"), F.lit(1).alias("hospitals"), "records")
    every = charges.sparkSession.createDataFrame(
        [(r, 0, 0) for r in ("listed", "leading zeros lost", "listed earlier", "never listed")],
        "reason string, hospitals int, records long")
    status = F.when(F.col("reason") == "listed", "EXISTS in stg_hospitals").otherwise(
        "MISSING from stg_hospitals (not in source data)")
    return tally.union(every).groupBy("reason").agg(
        F.sum("hospitals").alias("hospitals"), F.sum("records").alias("charge_records")).select(
        status.alias("source_status"), "reason", "hospitals", "charge_records")
