"""Hospital and state summaries built on the two detail facts.

Each fact is aggregated to one row per hospital *before* it meets the hospital
dimension, so the joins run on summary-sized inputs.  The published state
summary repeats every hospital once per geography key of its state; that
repetition is applied arithmetically (sums scale by the key count, means and
medians do not, and the sample deviation is rescaled) instead of being built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.aggregates import aggregate_with_percentiles
from carelake.operators.copies import copies, mean, total


def charges_by_hospital(charges: DataFrame) -> DataFrame:
    """Per hospital key: DRG count, four sums, three means, markup mean and two medians."""
    w = copies(charges)
    # Charges are moved as they are; groups made before would each carry the values of their medians.
    keyed = charges.where(F.col("hospital_key").isNotNull()).repartition("hospital_key")
    # A hospital has one row per DRG code, so its values fit a task.  A set of its codes leaves the rows as they are,
    # while a distinct count would first group by code, with a percentile buffer for each row.
    return keyed.groupBy("hospital_key").agg(
        F.size(F.collect_set("drg_code")).cast("bigint").alias("distinct_drg_count"),
        total("total_discharges", w).alias("total_discharges"),
        total("total_covered_charges", w).alias("total_covered_charges"),
        total("total_payments", w).alias("total_payments"),
        total("total_medicare_payments", w).alias("total_medicare_payments"),
        mean("avg_covered_charges", w).alias("avg_covered_charges"),
        mean("avg_total_payment", w).alias("avg_total_payment"),
        mean("avg_medicare_payment", w).alias("avg_medicare_payment"),
        mean("markup_ratio", w).alias("avg_markup_ratio"),
        F.percentile(F.col("avg_covered_charges").cast("double"), 0.5, w).alias("median_charge"),
        F.percentile(F.col("avg_total_payment").cast("double"), 0.5, w).alias("median_payment"),
    )


def readmissions_by_hospital(readm: DataFrame) -> DataFrame:
    """Per hospital key: measures, discharge and readmission sums, means and weighted ratio."""
    ratio = F.col("excess_readmission_ratio")
    dis = F.col("number_of_discharges")
    return readm.where(F.col("hospital_key").isNotNull()).groupBy("hospital_key").agg(
        F.count_distinct("measure_name").alias("readmission_measure_count"),
        F.sum(dis).alias("total_readmission_discharges"),
        F.sum("number_of_readmissions").alias("total_readmissions"),
        mean(ratio).alias("avg_excess_readmission_ratio"),
        mean("predicted_readmission_rate").alias("avg_predicted_rate"),
        mean("expected_readmission_rate").alias("avg_expected_rate"),
        F.try_divide(F.sum(ratio * dis).cast("double"),
                     F.sum(F.when(ratio.isNotNull(), dis)).cast("double")).alias("weighted_excess_ratio"),
    )


def fct_hospital_summary(charges: DataFrame, readm: DataFrame, dim_hospitals: DataFrame) -> DataFrame:
    """One row per current hospital row with zero-filled charge and readmission totals."""
    hosp = dim_hospitals.where(F.col("is_current")).select("hospital_key", "facility_id")
    c = charges_by_hospital(charges)
    r = readmissions_by_hospital(readm)
    j = hosp.join(c, "hospital_key", "left").join(r, "hospital_key", "left")
    def zero(name: str, t: str = "bigint") -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast(t)).alias(name)

    money = "decimal(38,2)"
    cdis, rdis = F.col("total_discharges"), F.col("total_readmission_discharges")
    return j.select(
        "hospital_key",
        "facility_id",
        zero("distinct_drg_count"),
        zero("total_discharges"),
        zero("total_covered_charges", money),
        zero("total_payments", money),
        zero("total_medicare_payments", money),
        "avg_covered_charges", "avg_total_payment", "avg_medicare_payment", "avg_markup_ratio",
        "median_charge", "median_payment",
        zero("readmission_measure_count"),
        zero("total_readmission_discharges"),
        zero("total_readmissions"),
        "avg_excess_readmission_ratio", "avg_predicted_rate", "avg_expected_rate", "weighted_excess_ratio",
        F.when((cdis > 0) & (rdis > 0), F.col("total_readmissions").cast("double") / cdis.cast("double"))
        .alias("overall_readmission_rate"),
        C.guarded_ratio("total_payments", cdis).alias("revenue_per_discharge"),
    )


def geography_by_state(dim_geography: DataFrame) -> DataFrame:
    """Per state: census labels and the number of distinct geography keys."""
    return dim_geography.where(F.col("state_abbreviation").isNotNull()).groupBy("state_abbreviation").agg(
        F.max("census_region").alias("census_region"),
        F.max("census_division").alias("census_division"),
        F.count_distinct("geography_key").alias("_k"),
    )


def _scaled_stddev(c: str, k: Column) -> Column:
    """Sample deviation of a column after every value is repeated ``k`` times."""
    n = F.count(c)
    ss = F.coalesce(F.var_samp(c) * (n - 1), F.lit(0.0))
    den = k * n - 1
    return F.when(den > 0, F.sqrt(k * ss / den))


def fct_state_summary(summary: DataFrame, dim_hospitals: DataFrame, dim_geography: DataFrame,
                      corrected: bool = False) -> DataFrame:
    """Per-state summary of hospital summaries.

    As published, each hospital summary row counts once per current hospital
    row with its key and once per geography key of its state, so sums are k
    times the hospitals' totals.  ``corrected`` counts each summary row once.
    """
    hosp = dim_hospitals.where(F.col("is_current")).select("hospital_key", F.col("state").alias("_state"))
    if corrected:
        hosp = hosp.distinct()
    geo = geography_by_state(dim_geography)
    base = (
        summary.join(hosp, "hospital_key")
        .join(geo, F.col("_state") == F.col("state_abbreviation"))
        .drop("_state")
    )
    k = F.lit(1) if corrected else F.first("_k")
    kc = F.lit(1) if corrected else F.col("_k")
    s = aggregate_with_percentiles(base, ["state_abbreviation"], [
        F.first("census_region").alias("census_region"),
        F.first("census_division").alias("census_division"),
        F.first("_k").alias("_k"),
        F.count_distinct("hospital_key").alias("hospital_count"),
        F.sum("total_discharges").alias("_dis"),
        F.sum("total_covered_charges").alias("_cov"),
        F.sum("total_payments").alias("_pay"),
        F.sum("total_medicare_payments").alias("_med"),
        F.sum("total_readmissions").alias("_readm"),
        F.sum("total_readmission_discharges").alias("_rdis"),
        F.avg("avg_covered_charges").alias("state_avg_covered_charges"),
        F.avg("avg_total_payment").alias("state_avg_total_payment"),
        F.avg("avg_medicare_payment").alias("state_avg_medicare_payment"),
        F.avg("avg_markup_ratio").alias("state_avg_markup_ratio"),
        F.avg("avg_excess_readmission_ratio").alias("state_avg_excess_readmission_ratio"),
        F.avg("weighted_excess_ratio").alias("state_weighted_excess_ratio"),
        _scaled_stddev("avg_covered_charges", k).alias("state_stddev_charges"),
        _scaled_stddev("avg_total_payment", k).alias("state_stddev_payments"),
        _scaled_stddev("avg_excess_readmission_ratio", k).alias("state_stddev_readmission_ratio"),
        F.min("avg_covered_charges").alias("state_min_charge"),
        F.max("avg_covered_charges").alias("state_max_charge"),
        F.min("avg_excess_readmission_ratio").alias("state_best_readmission_ratio"),
        F.max("avg_excess_readmission_ratio").alias("state_worst_readmission_ratio"),
    ], {"state_median_charge": ("avg_covered_charges", 0.5), "state_median_payment": ("avg_total_payment", 0.5)})
    scale = kc if corrected else F.col("_k")
    dis = (F.col("_dis") * scale).cast("bigint")
    pay = (F.col("_pay") * scale).cast("decimal(38,2)")
    rdis = (F.col("_rdis") * scale).cast("bigint")
    readm = (F.col("_readm") * scale).cast("bigint")
    common = [
        C.surrogate_key("state_abbreviation").alias("state_summary_key"),
        "state_abbreviation", "census_region", "census_division", "hospital_count",
        dis.alias("state_total_discharges"),
        (F.col("_cov") * scale).cast("decimal(38,2)").alias("state_total_covered_charges"),
        pay.alias("state_total_payments"),
        (F.col("_med") * scale).cast("decimal(38,2)").alias("state_total_medicare_payments"),
    ]
    if corrected:
        return s.select(
            *common,
            "state_avg_covered_charges", "state_avg_total_payment", "state_avg_markup_ratio",
            "state_median_charge", "state_median_payment", "state_stddev_charges",
            "state_min_charge", "state_max_charge", "state_avg_excess_readmission_ratio",
            "state_stddev_readmission_ratio",
            readm.alias("state_total_readmissions"),
            rdis.alias("state_total_readmission_discharges"),
            C.guarded_ratio(pay, dis).alias("state_revenue_per_discharge"),
        )
    return s.select(
        *common,
        "state_avg_covered_charges", "state_avg_total_payment", "state_avg_medicare_payment",
        "state_avg_markup_ratio", "state_median_charge", "state_median_payment",
        "state_stddev_charges", "state_stddev_payments", "state_min_charge", "state_max_charge",
        "state_avg_excess_readmission_ratio", "state_weighted_excess_ratio",
        readm.alias("state_total_readmissions"),
        rdis.alias("state_total_readmission_discharges"),
        "state_stddev_readmission_ratio", "state_best_readmission_ratio", "state_worst_readmission_ratio",
        C.guarded_ratio(pay, dis).alias("state_revenue_per_discharge"),
        C.guarded_ratio(readm, rdis).alias("state_overall_readmission_rate"),
    )
