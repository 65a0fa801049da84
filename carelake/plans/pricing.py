"""Hospital prices: charges far from the usual, totals for pivot tables, and what explains payments."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.functions import lookups
from carelake.operators.aggregates import aggregate_with_percentiles
from carelake.operators.ordering import broadcast_groups, null_safe_join
from carelake.sources.shared import stored

#: A charge is an outlier beyond so many interquartile ranges from the quartiles of its diagnosis group's logarithms.
OUTLIER_RANGES = 3
ROUNDING = 1e-9

PIVOT = ("state_abbreviation", "hospital_ownership", "drg_category_description", "urban_rural_classification")
PROFILE = ("hospital_ownership", "hospital_type", "hospital_overall_rating", "emergency_services", "census_region")


def _billed(stg_charges: DataFrame) -> DataFrame:
    return stg_charges.where((F.col("total_discharges") > 0) & (F.col("avg_covered_charges") > 0))


def charge_outliers(stg_charges: DataFrame) -> DataFrame:
    """Charges whose logarithm lies far outside the quartiles of their diagnosis group.

    Charges are taken as reported, without repair or cap, and a record sent again unchanged counts once.
    """
    charge = F.col("avg_covered_charges")
    rows = stored(_billed(stg_charges).select("hospital_id", "drg_code", "total_discharges", "avg_covered_charges").distinct()
                  .withColumn("_log", F.ln(charge.cast("double"))), "billed-charges")
    groups = stored(aggregate_with_percentiles(rows, ["drg_code"], [F.count(F.lit(1)).alias("group_records")], {
        "_q1": ("_log", 0.25), "_q2": ("_log", 0.5), "_q3": ("_log", 0.75)}), "charge-quartiles")
    reach = OUTLIER_RANGES * (F.col("_q3") - F.col("_q1")) + ROUNDING
    direction = F.when(F.col("_log") - F.col("_q3") > reach, "high").when(F.col("_q1") - F.col("_log") > reach, "low")
    typical = F.exp("_q2")
    return rows.join(broadcast_groups(groups), "drg_code").withColumn("direction", direction).where("direction is not null").select(
        "hospital_id", "drg_code", "total_discharges", "avg_covered_charges", "direction", "group_records",
        typical.alias("typical_charge"), (charge.cast("double") / typical).alias("times_typical"))


def _agreed(stg_hospitals: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(facility_id, agreed, columns): whether all records of a hospital have the same values, and these."""
    values = F.struct(*columns)
    return stg_hospitals.groupBy("facility_id").agg(F.min(values).alias("_low"), F.max(values).alias("_high")).select(
        "facility_id", F.col("_low").eqNullSafe(F.col("_high")).alias("agreed"), "_low.*")


def charge_pivot_cube(stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """Charge totals for every combination of the PIVOT attributes, with all subtotals; 'ALL' stands for any value.

    Charges are first added up per combination and hospital, so only that much smaller table is
    repeated for the sixteen subtotals.  A record sent again unchanged counts once.
    """
    owners = _agreed(stg_hospitals, ("hospital_ownership",))
    owner = F.when(F.col("agreed"), F.col("hospital_ownership"))
    n, m = F.col("total_discharges"), F.col("avg_medicare_payment")
    charge = C.strict_least(C.strict_greatest(F.col("avg_covered_charges"), m), F.lit(lookups.CHARGE_CAP).cast("decimal(18,2)"))
    # A hospital's charges come together once, before anything holds them in memory; most steps then stay in place.
    rows = _billed(stg_charges).repartition("hospital_id").distinct().select(
        "hospital_id", F.coalesce("state_abbreviation", F.lit("Unknown")).alias(PIVOT[0]), C.drg_category("drg_code").alias(PIVOT[2]),
        C.ruca_class("ruca_code", floor=True).alias(PIVOT[3]), n, (charge * n).cast("decimal(38,2)").alias("total_covered_charges"),
        (F.col("avg_total_payment") * n).cast("decimal(38,2)").alias("total_payments"))
    sums = ["total_discharges", "total_covered_charges", "total_payments"]
    first = rows.groupBy("hospital_id", PIVOT[0], PIVOT[2], PIVOT[3]).agg(
        F.count(F.lit(1)).alias("charge_records"), *[F.sum(c).alias(c) for c in sums])
    known = first.join(owners, F.col("hospital_id") == F.col("facility_id"), "left").withColumn(
        "hospital_ownership", F.coalesce(owner, F.lit("Unknown")))
    subsets = [F.struct(F.lit(i).alias("_subset"), *[(F.col(c) if kept else F.lit("ALL")).alias(c) for c, kept in zip(PIVOT, keep)])
               for i, keep in enumerate(product((True, False), repeat=len(PIVOT)))]
    counted = ["charge_records", *sums]
    cells = known.select("hospital_id", *counted, F.explode(F.array(*subsets)).alias("_cell")).select("hospital_id", *counted, "_cell.*")
    keys = ["_subset", *PIVOT]
    hospitals = cells.groupBy("hospital_id", *keys).agg(*[F.sum(c).alias(c) for c in counted])
    return hospitals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hospitals"), F.sum("charge_records").alias("charge_records"),
        F.sum("total_discharges").alias("total_discharges"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in sums[1:]]).drop("_subset")


def payment_profiles(index: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """Hospitals with a payment index and one agreed value for each PROFILE attribute, NULL being a value too."""
    region, _ = C.census("state")
    profiles = _agreed(stg_hospitals.withColumn("census_region", region), PROFILE).where("agreed")
    return index.where("payment_index is not null").join(profiles, F.col("hospital_id") == F.col("facility_id")).select(
        "hospital_id", *PROFILE, "payment_index")


def payment_effects(profiles: DataFrame) -> DataFrame:
    """(attribute, value, hospitals, effect): what each attribute value adds to the payment index, by least squares.

    Spark counts how often each two values occur together; the driver gets these counts alone, as many as
    pairs of attribute values, and solves for the effects.  The first row, without attribute, is the constant.
    Where values always go together only the sum of their effects is determined; it is split between them.
    """
    levels = F.array(F.struct(F.lit("").alias("attribute"), F.lit(None).cast("string").alias("value")),
                     *[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in PROFILE])
    # Hospitals with one profile are added up before their values are paired.
    cells = profiles.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("n"), F.sum("payment_index").alias("y")).select("n", "y", levels.alias("a"))
    pairs = cells.select("n", "y", "a", F.explode("a").alias("b")).select("n", "y", "b", F.explode("a").alias("a"))
    rows = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).collect()
    names = sorted({tuple(r["a"]) for r in rows}, key=lambda v: (v[0], v[1] is not None, v[1] or ""))
    at = {name: i for i, name in enumerate(names)}
    together, total = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in rows:
        together[at[tuple(r["a"])], at[tuple(r["b"])]] = r["n"]
        if not r["b"]["attribute"]:
            total[at[tuple(r["a"])]] = r["y"]
    effects = np.linalg.lstsq(together, total, rcond=1e-12)[0] if names else total
    return profiles.sparkSession.createDataFrame(
        [(a, v, int(together[i, i]), float(effects[i])) for i, (a, v) in enumerate(names)],
        "attribute string, value string, hospitals bigint, effect double")


def payment_drivers(profiles: DataFrame, effects: DataFrame) -> DataFrame:
    """Each hospital's payment index beside the one that its profile explains."""
    constant = effects.where("attribute = ''").first()
    expected = F.lit(constant["effect"] if constant else 0.0)
    columns = profiles.columns
    for c in PROFILE:
        own = effects.where(F.col("attribute") == c).select(
            F.col("value").cast(profiles.schema[c].dataType).alias(c), F.col("effect").alias(f"_{c}"))
        profiles = null_safe_join(profiles, broadcast_groups(own), [c])
        expected += F.col(f"_{c}")
    return profiles.select(*columns, expected.alias("expected_index")).withColumn(
        "relative_index", F.when(F.col("expected_index") > 0, F.col("payment_index") / F.col("expected_index")))
