"""Diagnostics for charge rows whose hospital is missing from the hospital dimension.

Orphan rows are counted per hospital id before they meet the dimension, so
each join sees one row per id rather than one per charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.copies import copies, number
from carelake.sources import schemas


def orphan_status(charges: DataFrame, hospitals: DataFrame, n: int = 20) -> DataFrame:
    """Orphan hospital ids with the most charge rows, and whether the dimension has the id."""
    orphans = charges.where(F.col("hospital_key").isNull()).groupBy("hospital_id").agg(
        number(copies(charges)).alias("_rows"))
    dim_ids = hospitals.where(F.col("is_current")).groupBy(F.col("facility_id").alias("_fid")).agg(
        F.count(F.lit(1)).alias("_dim_rows"))
    j = orphans.join(dim_ids, orphans["hospital_id"] == dim_ids["_fid"], "left")
    return j.select(
        "hospital_id",
        F.when(F.col("_dim_rows") > 0, "EXISTS in dim_hospitals").otherwise("MISSING from dim_hospitals")
        .alias("status"),
        (F.col("_rows") * F.coalesce(F.col("_dim_rows"), F.lit(1))).alias("charge_record_count"),
    ).orderBy(F.col("charge_record_count").desc(), "hospital_id").limit(n)


def orphan_source_trace(charges: DataFrame, stg_hospitals: DataFrame, n: int = 30) -> DataFrame:
    """Orphan ids traced back to the staged hospital file: found or missing, name and state."""
    orphans = charges.where(F.col("hospital_key").isNull()).groupBy("hospital_id").agg(
        F.count_distinct("charge_key").alias("charge_records"))
    staged = stg_hospitals.select(F.col("facility_id").alias("_fid"), "facility_name", "state").distinct()
    j = orphans.join(staged, orphans["hospital_id"] == staged["_fid"], "left")
    return j.select(
        "hospital_id",
        F.when(F.col("_fid").isNotNull(), "EXISTS in stg_hospitals")
        .otherwise("MISSING from stg_hospitals (not in source data)").alias("source_status"),
        "facility_name", "state", "charge_records",
    ).orderBy(F.col("charge_records").desc(), "hospital_id", F.col("facility_name").asc_nulls_last(),
              F.col("state").asc_nulls_last()).limit(n)


def key_coverage(charges: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Distinct hospital ids in the fact, in the current dimension, and among orphan rows."""
    in_fact = charges.agg(F.count_distinct("hospital_id").alias("unique_hospital_ids")) \
        .select(F.lit("Charges table").alias("source"), "unique_hospital_ids")
    in_dim = hospitals.where(F.col("is_current")).agg(F.count_distinct("facility_id").alias("unique_hospital_ids")) \
        .select(F.lit("dim_hospitals (current)").alias("source"), "unique_hospital_ids")
    orphans = charges.where(F.col("hospital_key").isNull()) \
        .agg(F.count_distinct("hospital_id").alias("unique_hospital_ids")) \
        .select(F.lit("Charges with NULL hospital_key").alias("source"), "unique_hospital_ids")
    return in_fact.unionByName(in_dim).unionByName(orphans)


def null_key_rate(df: DataFrame, column: str = "hospital_key") -> DataFrame:
    """Rows, rows with the key, rows without it, and the missing percentage."""
    w = copies(df)
    total = number(w)
    missing = number(w, F.col(column).isNull())
    return df.agg(
        total.alias("total_records"),
        number(w, F.col(column).isNotNull()).alias("records_with_key"),
        missing.alias("null_hospital_key_count"),
        C.percent(missing, total).alias("null_percentage"),
    )


def _sample(df: DataFrame, source: str, data_cols: list[str], order: list[str], n: int) -> DataFrame:
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in data_cols])
    top = df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
    # At most n rows reach this window.
    pos = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    return top.select(F.lit(source).alias("source"), pos.cast("int").alias("position"), text.alias("record"))


def sample_rows(loaded: dict[str, DataFrame], charges: DataFrame, per_table: int = 5,
                orphans: int = 10) -> DataFrame:
    """A repeatable peek: first records of each loaded raw table and of orphan fact rows."""
    out = None
    for ds, df in loaded.items():
        cols = schemas.raw_columns(ds)
        id_col = schemas.ID_COLUMNS[ds]
        order = ["_source_file", id_col] + [c for c in cols if c != id_col]
        s = _sample(df, ds, cols, order, per_table)
        out = s if out is None else out.unionByName(s)
    fact = _sample(charges.where(F.col("hospital_key").isNull()), "fct_inpatient_charges", charges.columns,
                   ["charge_key", "geography_key", "drg_key"] + [c for c in charges.columns
                                                                 if c not in ("charge_key", "geography_key",
                                                                              "drg_key")], orphans)
    return out.unionByName(fact)
