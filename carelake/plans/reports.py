"""Dashboard tiles and BI extracts over the charge and readmission facts.

Each report is a function from mart DataFrames to one DataFrame.  Aggregations
use partial (map-side) aggregation; dimension joins use whatever the caller
passes, which :class:`carelake.plans.marts.Marts` broadcasts only below a
checked row count.  Top-k reports end in ``orderBy(...).limit(n)``, which
Spark plans as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.functions import lookups
from carelake.operators.aggregates import group_percentiles
from carelake.operators.copies import COPIES, copies, counted, mean, number, repeated, total
from carelake.operators.ordering import null_safe_join


def _core(w: Column, prefix_mean: str = "avg_charge_per_discharge") -> list[Column]:
    return [
        _total("total_discharges", w),
        _total("total_covered_charges", w).alias("total_charges"),
        mean("avg_covered_charges", w).alias(prefix_mean),
        mean("markup_ratio", w).alias("avg_markup_ratio"),
    ]


def _total(c: str, w: Column) -> Column:
    """The sum of a summed column of charges that count ``w`` times, in the type that its own sum has."""
    return total(c, w).cast("bigint" if c == "total_discharges" else "decimal(38,2)").alias(c)


SUMMED = ["total_discharges", "total_covered_charges", "total_payments", "total_medicare_payments"]
AVERAGED = ["avg_covered_charges", "avg_total_payment", "avg_medicare_payment", "markup_ratio"]


def by_charge_key(charges: DataFrame, keys: Sequence[str], weight: Column | None = None) -> DataFrame:
    """One row per charge key with ``keys``, and sums that the next level adds up.

    A charge key stands for one hospital and one DRG code.  Once its rows are one, keys can be counted without
    the copy of every fact row that each distinct count would make.  ``weight`` says how often a row of the fact counts.
    """
    w = copies(charges) if weight is None else weight * copies(charges)
    return charges.groupBy("charge_key", *keys).agg(
        F.sum(w).alias("_rows"), F.sum(F.when(F.col("has_data_quality_issues"), w).otherwise(0)).alias("_issues"),
        F.sum(F.when(F.col("has_orphaned_hospital"), w).otherwise(0)).alias("_orphans"),
        *[F.sum(F.col(c) * w).alias(c) for c in SUMMED],
        *[F.struct(F.sum(F.col(c) * w).alias("sum"), F.sum(F.when(F.col(c).isNotNull(), w)).alias("n")).alias(c)
          for c in AVERAGED])


def _sum(c: str) -> Column:
    """The sum of a column of ``by_charge_key``, in the type that its own sum has there."""
    return F.sum(c).cast("bigint" if c == "total_discharges" else "decimal(38,2)").alias(c)


def _mean(c: str) -> Column:
    return F.try_divide(F.sum(f"{c}.sum").cast("double"), F.sum(f"{c}.n").cast("double"))


def dash_kpis(charges: DataFrame) -> DataFrame:
    """One row: records, discharges, charges, means, hospital and DRG counts, flagged share."""
    keyed = by_charge_key(charges, ["hospital_key", "drg_key"])
    totals = keyed.agg(
        F.count("charge_key").alias("total_charge_records"), _sum("total_discharges"),
        _sum("total_covered_charges").alias("total_charges"), _mean("avg_covered_charges").alias("avg_charge_per_discharge"),
        _mean("markup_ratio").alias("avg_markup_ratio"),
        F.coalesce(F.sum("_issues"), F.lit(0)).alias("records_with_quality_issues"),
        C.percent(F.sum("_issues"), F.sum("_rows")).alias("quality_issue_percentage"))
    counts = [keyed.groupBy(key).agg(F.lit(1).alias("_one")).agg(F.count(key).alias(name))
              for key, name in (("hospital_key", "hospital_count"), ("drg_key", "drg_count"))]
    # Three results of one row each become one row.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [totals, *counts])
    columns = ["total_charge_records", "total_discharges", "total_charges", "avg_charge_per_discharge", "avg_markup_ratio",
               "hospital_count", "drg_count", "records_with_quality_issues", "quality_issue_percentage"]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def approx_dash_kpis(charges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``dash_kpis`` with the three distinct counts estimated by HyperLogLog++.

    Distinct counts are the costly part of the exact tile (Spark expands each
    row once per distinct count); sketches merge map-side in bounded memory.
    """
    w = copies(charges)
    issues = number(w, F.col("has_data_quality_issues"))
    return charges.agg(
        F.approx_count_distinct("charge_key", rsd).alias("total_charge_records"),
        *_core(w),
        F.approx_count_distinct("hospital_key", rsd).alias("hospital_count"),
        F.approx_count_distinct("drg_key", rsd).alias("drg_count"),
        issues.alias("records_with_quality_issues"),
        C.percent(issues, number(w)).alias("quality_issue_percentage"),
    )


def _by_hospital(charges: DataFrame) -> DataFrame:
    """Per hospital key the charge records and rows, and the sums that groups of hospitals add up."""
    # Rows of a hospital come together once; both groupings then stay where they are.
    keyed = by_charge_key(charges.where(F.col("hospital_key").isNotNull()).select(
        "charge_key", "hospital_key", "has_data_quality_issues", "has_orphaned_hospital", *SUMMED, *AVERAGED,
        copies(charges).alias(COPIES)).repartition("hospital_key"), ["hospital_key"])
    return keyed.groupBy("hospital_key").agg(
        F.count("charge_key").alias("charge_records"), F.sum("_rows").alias("_rows"), F.sum("_orphans").alias("_orphans"),
        *[_sum(c) for c in ("total_discharges", "total_covered_charges")],
        *[F.struct(F.sum(f"{c}.sum").alias("sum"), F.sum(f"{c}.n").alias("n")).alias(c)
          for c in ("avg_covered_charges", "markup_ratio")])


def _hospital_core(w: Column) -> list[Column]:
    """As ``_core`` over rows of ``_by_hospital`` that count ``w`` times."""
    def ratio(c: str) -> Column:
        return F.try_divide(total(f"{c}.sum", w).cast("double"), total(f"{c}.n", w).cast("double"))

    return [_total("total_discharges", w), _total("total_covered_charges", w).alias("total_charges"),
            ratio("avg_covered_charges").alias("avg_charge_per_discharge"), ratio("markup_ratio").alias("avg_markup_ratio")]


def dash_top_hospitals(charges: DataFrame, hospitals: DataFrame, n: int = 50) -> DataFrame:
    """Top hospital groups by total charges, grouped by name, state, ownership and rating."""
    keys = ["facility_name", "state", "hospital_ownership", "hospital_overall_rating"]
    # A hospital key's equal rows multiply its charges but not its records.
    joined = _by_hospital(charges).join(counted(hospitals, "hospital_key", *keys, name="_h_rows"), "hospital_key", "left")
    w = F.coalesce(F.col("_h_rows"), F.lit(1))
    agg = joined.groupBy(*keys).agg(
        F.sum("charge_records").alias("charge_records"),
        *_hospital_core(w),
        number(F.col("_orphans") * w).alias("orphaned_records"),
    )
    return agg.orderBy(F.col("total_charges").desc_nulls_first(), *[F.col(k).asc_nulls_last() for k in keys]) \
        .limit(n).select(*keys, "charge_records", "total_discharges", "total_charges",
                         "avg_charge_per_discharge", "avg_markup_ratio", "orphaned_records")


def dash_by_ownership(charges: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Charges by ownership class, largest total first; the rating mean weighs charge rows."""
    h = counted(hospitals, "hospital_key", "hospital_ownership", "hospital_overall_rating", name="_h_rows")
    w = F.col("_h_rows")
    return _by_hospital(charges).join(h, "hospital_key").groupBy("hospital_ownership").agg(
        F.count_distinct("hospital_key").alias("hospital_count"),
        *_hospital_core(w),
        mean("hospital_overall_rating", w * F.col("_rows")).alias("avg_rating"),
    ).orderBy(F.col("total_charges").desc_nulls_first(), F.col("hospital_ownership"))


def dash_top_drgs(charges: DataFrame, drgs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` diagnosis groups with the highest total covered charges."""
    keys = ["drg_code", "drg_description", "drg_category_description"]
    # A key stands for one code, so totals by key hold for each of the code's descriptions.
    w = copies(charges)
    by_key = charges.groupBy("drg_key").agg(
        F.count_distinct("charge_key").alias("charge_records"),
        _total("total_discharges", w),
        mean("avg_covered_charges", w).alias("avg_charge"),
        mean("avg_medicare_payment", w).alias("avg_medicare_payment"),
        mean("markup_ratio", w).alias("avg_markup_ratio"),
        _total("total_covered_charges", w).alias("total_charges"),
        _total("total_medicare_payments", w),
    )
    agg = by_key.join(drgs.select("drg_key", *keys), "drg_key").select(*keys, *by_key.columns[1:])
    return agg.orderBy(F.col("total_charges").desc_nulls_first(), F.col("drg_code").asc_nulls_last(),
                       F.col("drg_description").asc_nulls_last()).limit(n)


def dash_by_drg_category(charges: DataFrame, drgs: DataFrame) -> DataFrame:
    """Charges per DRG category, orphan hospitals included, largest total first."""
    d = drgs.select("drg_key", "drg_category_description")
    joined = charges.join(d, "drg_key")
    return joined.groupBy("drg_category_description").agg(
        F.count_distinct("drg_code").alias("drg_count"),
        *_core(copies(charges), "avg_charge"),
    ).orderBy(F.col("total_charges").desc_nulls_first(), "drg_category_description")


def _by_place(charges: DataFrame, geography: DataFrame, key: str) -> DataFrame:
    g = counted(geography, "geography_key", key, name="_g_rows")
    joined = charges.where(F.col("hospital_key").isNotNull()).join(g, "geography_key")
    return joined.groupBy(key).agg(
        F.count_distinct("hospital_key").alias("hospital_count"),
        *_core(copies(charges) * F.col("_g_rows")),
    ).orderBy(F.col("total_charges").desc_nulls_first(), F.col(key))


def dash_by_state(charges: DataFrame, geography: DataFrame) -> DataFrame:
    """Charges per state for matched hospitals, largest total first."""
    return _by_place(charges, geography, "state_abbreviation")


def dash_urban_rural(charges: DataFrame, geography: DataFrame) -> DataFrame:
    """Charges per urban/rural class for matched hospitals, largest total first."""
    return _by_place(charges, geography, "urban_rural_classification")


def _charge_stats(charges: DataFrame) -> DataFrame:
    w = copies(charges)
    return charges.where(F.col("hospital_key").isNotNull()).groupBy("hospital_key").agg(
        number(w).alias("_rows"),
        total("avg_covered_charges", w).alias("_c_sum"),
        number(w, F.col("avg_covered_charges").isNotNull()).alias("_c_n"),
        total("markup_ratio", w).alias("_m_sum"),
        number(w, F.col("markup_ratio").isNotNull()).alias("_m_n"),
    )


def _readmission_stats(readm: DataFrame) -> DataFrame:
    return readm.where(F.col("hospital_key").isNotNull()).groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("_r_rows"),
        F.sum("excess_readmission_ratio").alias("_r_sum"),
        F.count("excess_readmission_ratio").alias("_r_n"),
    )


def dash_quality_vs_cost(hospitals: DataFrame, charges: DataFrame, readm: DataFrame,
                         corrected: bool = False) -> DataFrame:
    """Per star rating: hospitals with charges, mean charge, markup and readmission ratio.

    As published, charges and readmissions are joined to the hospital at the
    same time, so a charge row counts max(1, readmission rows) times and a
    ratio counts once per charge row.  Those weights are applied to per-hospital
    sums instead of building the product.  ``corrected`` counts each row once.
    """
    cs = _charge_stats(charges)
    rs = _readmission_stats(readm)
    h = hospitals.select("hospital_key", "hospital_overall_rating")
    if corrected:
        h = h.distinct()
    j = h.join(cs, "hospital_key").join(rs, "hospital_key", "left")
    if corrected:
        cw = F.lit(1)
        rw = F.lit(1)
    else:
        cw = F.greatest(F.coalesce(F.col("_r_rows"), F.lit(0)), F.lit(1))
        rw = F.col("_rows")
    agg = j.groupBy("hospital_overall_rating").agg(
        F.count_distinct("hospital_key").alias("hospital_count"),
        F.try_divide(F.sum(F.col("_c_sum") * cw).cast("double"), F.sum(F.col("_c_n") * cw).cast("double"))
        .alias("avg_charge"),
        F.try_divide(F.sum(F.col("_m_sum") * cw), F.sum(F.col("_m_n") * cw).cast("double"))
        .alias("avg_markup_ratio"),
        F.try_divide(F.sum(F.col("_r_sum") * rw).cast("double"), F.sum(F.col("_r_n") * rw).cast("double"))
        .alias("avg_excess_readmission_ratio"),
    )
    return agg.orderBy(F.col("hospital_overall_rating").desc_nulls_first())


def dash_top_readmission_rates(readm: DataFrame, hospitals: DataFrame, n: int = 50) -> DataFrame:
    """Hospital groups with the highest observed readmission percentage."""
    keys = ["facility_name", "state", "hospital_overall_rating"]
    h = hospitals.select("hospital_key", *keys)
    joined = readm.join(h, "hospital_key")
    agg = joined.groupBy(*keys).agg(
        F.sum("number_of_discharges").alias("total_discharges"),
        F.sum("number_of_readmissions").alias("total_readmissions"),
        mean("excess_readmission_ratio").alias("avg_excess_readmission_ratio"),
    ).where(F.col("total_discharges") > 0)
    rate = F.col("total_readmissions").cast("double") * 100.0 / F.col("total_discharges").cast("double")
    return agg.withColumn("readmission_rate", rate).orderBy(
        F.col("readmission_rate").desc_nulls_first(), *[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def dash_quality_summary(charges: DataFrame) -> DataFrame:
    """One row: records, flagged, orphaned, each flag's count and the issue percentage."""
    w = copies(charges)
    issues = number(w, F.col("has_data_quality_issues"))
    return charges.agg(
        number(w).alias("total_records"),
        issues.alias("records_with_issues"),
        number(w, F.col("has_orphaned_hospital")).alias("orphaned_records"),
        number(w, F.col("data_quality_flag_covered_charges_issue")).alias("covered_charges_issues"),
        number(w, F.col("data_quality_flag_capped_charges")).alias("capped_charges"),
        number(w, F.col("data_quality_flag_capped_markup_ratio")).alias("capped_markup_ratios"),
        C.percent(issues, number(w)).alias("quality_issue_percentage"),
    )


def dash_top_orphans(charges: DataFrame, n: int = 20) -> DataFrame:
    """Hospital ids with the most charge records that match no current hospital."""
    w = copies(charges)
    return charges.where(F.col("has_orphaned_hospital")).groupBy("hospital_id").agg(
        number(w).alias("charge_records"),
        _total("total_discharges", w),
        _total("total_covered_charges", w).alias("total_charges"),
        mean("avg_covered_charges", w).alias("avg_charge"),
    ).orderBy(F.col("charge_records").desc(), F.col("hospital_id").asc_nulls_last()).limit(n)


def dash_monthly_trend(charges: DataFrame, as_of) -> DataFrame:
    """Charge volume per month; charges carry no date, so every row takes ``as_of``."""
    month, w = F.trunc(F.lit(as_of).cast("date"), "month"), copies(charges)
    return charges.groupBy(month.alias("month")).agg(
        F.count_distinct("charge_key").alias("charge_records"),
        _total("total_discharges", w),
        _total("total_covered_charges", w).alias("total_charges"),
        mean("avg_covered_charges", w).alias("avg_charge"),
    ).orderBy(F.col("month").desc())


FACT_WIDE_COLUMNS = [
    "charge_key", "hospital_key", "drg_key", "geography_key", "hospital_id", "drg_code", "total_discharges",
    "avg_total_payment", "avg_medicare_payment", "avg_covered_charges", "avg_covered_charges_original",
    "avg_covered_charges_fixed", "total_covered_charges", "total_payments", "total_medicare_payments",
    "markup_ratio", "markup_ratio_original", "medicare_payment_ratio", "revenue_per_discharge",
    "data_quality_flag_covered_charges_issue", "data_quality_flag_capped_charges",
    "data_quality_flag_capped_markup_ratio", "has_orphaned_hospital", "has_data_quality_issues",
]


def bi_charges_wide(charges: DataFrame, hospitals: DataFrame, drgs: DataFrame, geography: DataFrame) -> DataFrame:
    """Flat extract of matched charge rows with hospital, DRG and place attributes.

    A hospital's charges name few places.  The attributes of each hospital and place that occur together are
    put together first, so charges are moved once and without them.
    """
    h = hospitals.select(
        "hospital_key", "facility_id", "facility_name", "address", "city", F.col("state").alias("hospital_state"),
        "zip_code", "county", "telephone_number", "hospital_type", "hospital_ownership", "emergency_services",
        "birthing_friendly", "hospital_overall_rating", "rating_footnote")
    d = drgs.select("drg_key", F.col("drg_code").alias("drg_code_dim"), "drg_description", "drg_category_code",
                    "drg_category_description")
    g = geography.select(
        "geography_key", "state_abbreviation", F.col("county").alias("geography_county"),
        F.col("city").alias("geography_city"), F.col("zip_code").alias("geography_zip"),
        "urban_rural_classification", "census_region", "census_division")
    both = ["hospital_key", "geography_key"]
    profiles = charges.select(*both).distinct().join(h, "hospital_key").join(g, "geography_key")
    j = charges.select(*FACT_WIDE_COLUMNS).join(profiles, both).join(d, "drg_key")
    return j.select(
        *FACT_WIDE_COLUMNS, *[c for c in h.columns if c != "hospital_key"],
        *[c for c in d.columns if c != "drg_key"], *[c for c in g.columns if c != "geography_key"],
        C.guarded_ratio("total_covered_charges", "total_discharges").alias("charge_per_discharge"),
        F.when(F.col("has_data_quality_issues"), 0).otherwise(100).cast("int").alias("quality_score_row"),
    )


READM_WIDE_COLUMNS = [
    "readmission_key", "hospital_key", "geography_key", "start_date_key", "end_date_key", "measure_name",
    "measure_category", "number_of_discharges", "number_of_readmissions", "excess_readmission_ratio",
    "predicted_readmission_rate", "expected_readmission_rate", "observed_readmission_rate",
    "performance_category", "start_date", "end_date", "footnote",
]


def bi_readmissions_wide(readm: DataFrame, hospitals: DataFrame, geography: DataFrame) -> DataFrame:
    """Flat extract of readmission rows with hospital and stand-in place attributes."""
    h = hospitals.select(
        "hospital_key", "facility_id", "facility_name", "address", "city", F.col("state").alias("hospital_state"),
        "zip_code", "county", "hospital_type", "hospital_ownership", "emergency_services", "birthing_friendly",
        "hospital_overall_rating", "rating_footnote",
        *[f"{g}_measures_{k}" for g in ("mort", "safety", "readm") for k in ("better", "no_different", "worse")])
    g = geography.select(
        "geography_key", "state_abbreviation", F.col("county").alias("geography_county"),
        F.col("city").alias("geography_city"), "urban_rural_classification", "census_region", "census_division")
    j = readm.select(*READM_WIDE_COLUMNS).join(h, "hospital_key").join(g, "geography_key")
    ratio = F.col("excess_readmission_ratio")
    return j.select(
        *READM_WIDE_COLUMNS, *[c for c in h.columns if c != "hospital_key"],
        *[c for c in g.columns if c != "geography_key"],
        C.below_bands(ratio, lookups.TIER_BANDS, lookups.TIER_DEFAULT).alias("performance_tier"),
        C.flag(ratio < 1).alias("is_better_than_expected"),
        C.flag(F.col("number_of_discharges") >= 25).alias("has_sufficient_volume"),
    )


def bi_drg_summary(charges: DataFrame, drgs: DataFrame) -> DataFrame:
    """Per DRG: records, hospitals, totals, means, charge range and exact median."""
    keys = ["drg_key", "drg_code", "drg_description", "drg_category_description"]
    medians = group_percentiles(charges, ["drg_key"], {"median_charge": ("avg_covered_charges", 0.5)})
    ranges = charges.groupBy("drg_key").agg(F.min("avg_covered_charges").alias("min_charge"),
                                            F.max("avg_covered_charges").alias("max_charge"))
    by_key = by_charge_key(charges, ["hospital_key", "drg_key"]).groupBy("drg_key").agg(
        F.count("charge_key").alias("total_charge_records"),
        F.count("hospital_key").alias("hospital_count"),  # each in one charge key of the DRG code
        *[_sum(c) for c in SUMMED],
        _mean("avg_covered_charges").alias("avg_covered_charges"), _mean("avg_total_payment").alias("avg_total_payment"),
        _mean("avg_medicare_payment").alias("avg_medicare_payment"), _mean("markup_ratio").alias("avg_markup_ratio"),
        F.sum("_issues").alias("records_with_quality_issues")).join(ranges, "drg_key").join(medians, "drg_key", "left")
    return by_key.join(drgs.select(*keys), "drg_key").select(
        *keys, "total_charge_records", "hospital_count", "total_discharges", "total_covered_charges",
        "total_payments", "total_medicare_payments", "avg_covered_charges", "avg_total_payment",
        "avg_medicare_payment", "avg_markup_ratio", "min_charge", "max_charge", "median_charge",
        "records_with_quality_issues",
    ).orderBy(F.col("total_covered_charges").desc_nulls_first(), "drg_code", "drg_description")


HOSPITAL_ATTRIBUTES = [
    "hospital_key", "facility_id", "facility_name", "address", "city", "state", "zip_code", "county",
    "telephone_number", "hospital_type", "hospital_ownership", "emergency_services", "birthing_friendly",
    "hospital_overall_rating", "rating_footnote",
    "mort_group_measure_count", "facility_mort_measures", "mort_measures_better", "mort_measures_no_different",
    "mort_measures_worse", "safety_group_measure_count", "facility_safety_measures", "safety_measures_better",
    "safety_measures_no_different", "safety_measures_worse", "readm_group_measure_count",
    "facility_readm_measures", "readm_measures_better", "readm_measures_no_different", "readm_measures_worse",
]


def bi_hospital_summary(charges: DataFrame, hospitals: DataFrame, geography: DataFrame) -> DataFrame:
    """Per current hospital: thirty attributes, charge totals and means, flags and place class.

    Charges are aggregated per hospital key first (with each place match
    counted as the published left join counts it) and only then joined to the
    wide hospital attributes.
    """
    g = geography.groupBy("geography_key").agg(
        number(copies(geography)).alias("_gm"), F.max("urban_rural_classification").alias("_cls"))
    c = charges.where(F.col("hospital_key").isNotNull()).join(g, "geography_key", "left")
    w = F.coalesce(F.col("_gm"), F.lit(1))

    per_h = by_charge_key(c, ["hospital_key", "drg_key", "_cls"], w).groupBy("hospital_key").agg(
        F.size(F.collect_set("charge_key")).cast("bigint").alias("total_charge_records"),
        F.size(F.collect_set("drg_key")).cast("bigint").alias("distinct_drg_count"),  # at most all DRG codes
        F.sum("_rows").alias("_rows"), F.sum("_issues").alias("_issues"), F.sum("_orphans").alias("_orphans"),
        *[_sum(c) for c in SUMMED], *[_mean(c).alias(c) for c in AVERAGED],
        F.max("_cls").alias("urban_rural_classification"),
    )
    dims = hospitals.select(*HOSPITAL_ATTRIBUTES).groupBy(*HOSPITAL_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_dm"))
    j = dims.join(per_h, "hospital_key")
    dm = F.col("_dm")

    return j.select(
        *HOSPITAL_ATTRIBUTES,
        "total_charge_records",
        (F.col("total_discharges") * dm).cast("bigint").alias("total_discharges"),
        (F.col("total_covered_charges") * dm).cast("decimal(38,2)").alias("total_covered_charges"),
        (F.col("total_payments") * dm).cast("decimal(38,2)").alias("total_payments"),
        (F.col("total_medicare_payments") * dm).cast("decimal(38,2)").alias("total_medicare_payments"),
        F.col("avg_covered_charges").alias("avg_charge_per_discharge"),
        F.col("avg_total_payment").alias("avg_total_payment"),
        F.col("avg_medicare_payment").alias("avg_medicare_payment"),
        F.col("markup_ratio").alias("avg_markup_ratio"),
        (F.col("_issues") * dm).cast("bigint").alias("records_with_quality_issues"),
        (F.col("_orphans") * dm).cast("bigint").alias("orphaned_records"),
        C.percent(F.col("_issues"), F.col("_rows")).alias("quality_issue_percentage"),
        "distinct_drg_count",
        "urban_rural_classification",
    ).orderBy(F.col("total_covered_charges").desc_nulls_first(), "hospital_key")


def drg_charge_percentiles(charges: DataFrame, percentiles: dict[str, float] | None = None) -> DataFrame:
    """Exact interpolated percentiles of the repaired mean covered charge per DRG code."""
    ps = percentiles or {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}
    vals = charges.where(F.col("avg_covered_charges").isNotNull())
    counts = vals.groupBy("drg_code").agg(number(copies(vals)).alias("row_count"))
    pct = group_percentiles(vals, ["drg_code"], {name: ("avg_covered_charges", p) for name, p in ps.items()})
    return null_safe_join(counts, pct, ["drg_code"], "left").select("drg_code", "row_count", *ps.keys())


def approx_drg_charge_quantiles(charges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and median per DRG from mergeable quantile sketches.

    ``accuracy`` bounds the rank error at 1/accuracy of each group's size; the
    default keeps it ten times inside a 1% bound.
    """
    vals = repeated(charges.where(F.col("avg_covered_charges").isNotNull()))
    q = F.percentile_approx(F.col("avg_covered_charges").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy("drg_code").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q")).select(
        "drg_code", "row_count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))
