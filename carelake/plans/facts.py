"""Detail facts: inpatient charges and readmissions.

Both facts are one pass over the staged rows plus lookups into small
dimensions.  Lookups go through :func:`lookup`, which broadcasts a dimension
only when its row count is under a stated bound and otherwise leaves the join
to a shuffle (with AQE skew splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.functions import lookups
from collections.abc import Callable

from carelake.operators.aggregates import first_in, keep_best
from carelake.operators.copies import COPIES, counted, repeated
from carelake.operators.ordering import add_row_numbers
from carelake.plans.dimensions import SINCE, in_calendar

NULL_DATE = "1900-01-01"


Lookup = Callable[..., DataFrame]


def as_is(dim: DataFrame, of: DataFrame | None = None) -> DataFrame:
    return dim


def fct_inpatient_charges(stg_charges: DataFrame, dim_hospitals: DataFrame, dim_drg_codes: DataFrame,
                          dim_geography: DataFrame, lookup: Lookup = as_is) -> DataFrame:
    """Charge fact at hospital x DRG grain with keys, repaired amounts, ratios and flags.

    Keeps rows with positive discharges and covered charge.  Every matching
    dimension row multiplies the charge row, as the published mart does;
    charges of unknown hospitals are kept and flagged as orphans.  If charges, DRG codes and places are stamped
    with the time from which they exist, each fact row is too: with the latest of them.
    """
    return repeated(counted_charges(stg_charges, dim_hospitals, dim_drg_codes, dim_geography, lookup))


def counted_charges(stg_charges: DataFrame, dim_hospitals: DataFrame, dim_drg_codes: DataFrame,
                    dim_geography: DataFrame, lookup: Lookup = as_is) -> DataFrame:
    """The charge fact with each charge row once and the number of times that it stands there.

    Dimension rows with equal keys give equal fact rows, so they are counted before charges meet them.
    """
    parts = {"_charge": stg_charges, "_drg": dim_drg_codes, "_place": dim_geography}
    dated = all(SINCE in part.columns for part in parts.values())

    def stamp(part: str) -> list[Column]:
        return [F.col(SINCE).alias(part + SINCE)] if dated else []

    if dated:
        stg_charges = stg_charges.withColumnRenamed(SINCE, "_charge" + SINCE)
    charges = stg_charges.where((F.col("total_discharges") > 0) & (F.col("avg_covered_charges") > 0))
    hosp = lookup(counted(dim_hospitals.where(F.col("is_current")), "hospital_key", F.col("facility_id").alias("_h_id"),
                          name="_h_rows"), of=dim_hospitals)
    drg = lookup(counted(dim_drg_codes, "drg_key", F.col("drg_code").alias("_d_code"), *stamp("_drg"), name="_d_rows"),
                 of=dim_drg_codes)
    geo = lookup(counted(
        dim_geography,
        "geography_key",
        F.col("state_abbreviation").alias("_g_state"),
        F.col("city").alias("_g_city"),
        F.col("zip_code").alias("_g_zip"),
        *stamp("_place"),
        name="_g_rows",
    ), of=dim_geography)
    joined = (
        charges.join(hosp, charges["hospital_id"] == hosp["_h_id"], "left")
        .join(drg, F.col("drg_code") == F.col("_d_code"), "left")
        .join(geo, (F.col("state_abbreviation") == F.col("_g_state")) & (F.col("city") == F.col("_g_city"))
              & (F.col("zip_code") == F.col("_g_zip")), "left")
    )
    if dated:
        joined = joined.withColumn(SINCE, F.greatest(*[part + SINCE for part in parts]))
    matches = [F.coalesce(F.col(n), F.lit(1)) for n in ("_h_rows", "_d_rows", "_g_rows")]
    return charge_measures(joined.withColumn(COPIES, matches[0] * matches[1] * matches[2]))


def charge_measures(joined: DataFrame) -> DataFrame:
    """Repair, cap, ratio and flag columns of the charge fact from staged amounts."""
    c = F.col("avg_covered_charges")
    m = F.col("avg_medicare_payment")
    p = F.col("avg_total_payment")
    n = F.col("total_discharges")
    fixed = C.strict_greatest(c, m)
    capped = C.strict_least(fixed, F.lit(lookups.CHARGE_CAP).cast("decimal(18,2)"))
    markup_orig = F.when(m > 0, fixed.cast("double") / m.cast("double"))
    markup = C.strict_least(markup_orig, F.lit(lookups.MARKUP_CAP))
    covered_issue = C.flag(c < m)
    capped_flag = C.flag(c > F.lit(lookups.CHARGE_CAP).cast("decimal(18,2)"))
    markup_flag = C.flag((m > 0) & (markup_orig > lookups.MARKUP_CAP))
    orphan = F.col("hospital_key").isNull()
    return joined.select(
        C.surrogate_key("hospital_id", "drg_code").alias("charge_key"),
        "hospital_key",
        "drg_key",
        "geography_key",
        "hospital_id",
        "drg_code",
        n.alias("total_discharges"),
        p.alias("avg_total_payment"),
        m.alias("avg_medicare_payment"),
        c.alias("avg_covered_charges_original"),
        fixed.cast("decimal(18,2)").alias("avg_covered_charges_fixed"),
        capped.cast("decimal(18,2)").alias("avg_covered_charges"),
        covered_issue.alias("data_quality_flag_covered_charges_issue"),
        capped_flag.alias("data_quality_flag_capped_charges"),
        orphan.alias("has_orphaned_hospital"),
        (capped * n).cast("decimal(38,2)").alias("total_covered_charges"),
        (p * n).cast("decimal(38,2)").alias("total_payments"),
        (m * n).cast("decimal(38,2)").alias("total_medicare_payments"),
        markup_orig.alias("markup_ratio_original"),
        markup.alias("markup_ratio"),
        markup_flag.alias("data_quality_flag_capped_markup_ratio"),
        C.guarded_ratio(m, p).alias("medicare_payment_ratio"),
        (p.cast("double") / n.cast("double")).alias("revenue_per_discharge"),
        (covered_issue | capped_flag | markup_flag | orphan).alias("has_data_quality_issues"),
        *[c for c in (SINCE, COPIES) if c in joined.columns],
    )


READMISSION_COLUMNS = [
    "facility_id", "facility_name", "state", "measure_name", "number_of_discharges",
    "number_of_readmissions", "excess_readmission_ratio", "predicted_readmission_rate",
    "expected_readmission_rate", "start_date", "end_date", "footnote",
]


def _period(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(NULL_DATE).cast("date"))


def readmission_key() -> list[Column]:
    """What makes readmission records the same: hospital, measure and period, a missing date being the earliest."""
    return [F.col("facility_id"), F.col("measure_name"), _period("start_date"), _period("end_date")]


def dedupe_readmissions(stg_readmissions: DataFrame) -> DataFrame:
    """One record per hospital, measure and period: most discharges, then most readmissions.

    Rows without a ratio or without positive discharges are removed first; a
    NULL date groups as 1900-01-01.  Remaining ties go to the smallest ratio,
    rates, state, name and footnote (NULL last), so the choice is repeatable.
    """
    kept = stg_readmissions.where(
        F.col("excess_readmission_ratio").isNotNull() & (F.col("number_of_discharges") > 0)
    ).select(*READMISSION_COLUMNS)
    c = F.col
    order = first_in(
        c("number_of_discharges"), c("number_of_readmissions"), c("excess_readmission_ratio"),
        c("predicted_readmission_rate"), c("expected_readmission_rate"), c("state"), c("facility_name"),
        c("footnote"), descending=[True, True, False, False, False, False, False, False])
    best = keep_best(kept, readmission_key(), order)
    return best.select(*READMISSION_COLUMNS)


def readmission_sequence_ids(deduped: DataFrame) -> DataFrame:
    """Gap-free global number 1..N in business-key order, computed without one-task windows."""
    keyed = deduped.select(
        "facility_id", "measure_name", "start_date", "end_date",
        _period("start_date").alias("_s"), _period("end_date").alias("_e"),
    )
    numbered = add_row_numbers(
        keyed, [("facility_id", True), ("measure_name", True), ("_s", True), ("_e", True)],
        row_number="unique_sequence_id")
    return numbered.select("facility_id", "measure_name", "start_date", "end_date",
                           F.col("unique_sequence_id").cast("long").alias("unique_sequence_id"))


def state_representative_geography(dim_geography: DataFrame) -> DataFrame:
    """The smallest geography key of each state, the readmission fact's stand-in place."""
    return (
        dim_geography.where(F.col("state_abbreviation").isNotNull())
        .groupBy("state_abbreviation")
        .agg(F.min("geography_key").alias("geography_key"))
    )


def fct_readmissions(deduped: DataFrame, dim_hospitals: DataFrame, dim_geography: DataFrame,
                     stable_keys: bool = False, lookup: Lookup = as_is) -> DataFrame:
    """Readmission fact: one row per deduplicated record with keys and categories.

    ``stable_keys`` hashes only the business columns into ``readmission_key``;
    otherwise the key also carries the global sequence number, as published.
    """
    hosp = lookup(
        dim_hospitals.where(F.col("is_current")).select("facility_id", "hospital_key").distinct()
        .withColumnRenamed("facility_id", "_h_id"), of=dim_hospitals)
    geo = lookup(state_representative_geography(dim_geography).withColumnRenamed(
        "state_abbreviation", "_g_state"), of=dim_geography)
    base = deduped
    if stable_keys:
        key = C.surrogate_key("facility_id", "measure_name", C.date_text("start_date"), C.date_text("end_date"))
    else:
        seq = readmission_sequence_ids(deduped)
        base = _join_period(deduped, seq)
        key = C.surrogate_key("facility_id", "measure_name", C.date_text("start_date"), C.date_text("end_date"),
                              F.col("unique_sequence_id"))
    joined = (
        base.join(hosp, F.col("facility_id") == F.col("_h_id"), "left")
        .join(geo, F.col("state") == F.col("_g_state"), "left")
    )
    ratio = F.col("excess_readmission_ratio")
    performance = (
        F.when(ratio < 1, "Better than Expected")
        .when(ratio == 1, "As Expected")
        .when(ratio > 1, "Worse than Expected")
        .otherwise(lookups.PERFORMANCE_UNKNOWN)
    )
    return joined.select(
        key.alias("readmission_key"),
        "hospital_key",
        "geography_key",
        in_calendar("start_date").alias("start_date_key"),
        in_calendar("end_date").alias("end_date_key"),
        "facility_id",
        "measure_name",
        C.classify_measure("measure_name").alias("measure_category"),
        "number_of_discharges",
        "number_of_readmissions",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        (F.col("number_of_readmissions").cast("double") / F.col("number_of_discharges").cast("double"))
        .alias("observed_readmission_rate"),
        performance.alias("performance_category"),
        "start_date",
        "end_date",
        "footnote",
    )


def _join_period(deduped: DataFrame, seq: DataFrame) -> DataFrame:
    """Attach the sequence number on the business key, NULL dates matching NULL dates."""
    s = seq.select(
        F.col("facility_id").alias("_q_id"), F.col("measure_name").alias("_q_m"),
        F.col("start_date").alias("_q_s"), F.col("end_date").alias("_q_e"), "unique_sequence_id")
    cond = ((F.col("facility_id") == F.col("_q_id")) & (F.col("measure_name") == F.col("_q_m"))
            & F.col("start_date").eqNullSafe(F.col("_q_s")) & F.col("end_date").eqNullSafe(F.col("_q_e")))
    return deduped.join(s, cond, "left").drop("_q_id", "_q_m", "_q_s", "_q_e")
