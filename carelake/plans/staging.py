"""Staging: typed, renamed records from the loaded raw tables.

Each staging function is one ``where`` plus one ``select`` over a loaded table,
so Catalyst collapses it into the scan's whole-stage code and prunes every raw
column the caller does not use.  No row is deduplicated here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.sources import schemas

# The 19 measure-count columns of the hospital file, staged as bigint.
HOSPITAL_COUNT_COLUMNS = [
    f"{g}_group_measure_count" for g in ("mort", "safety", "readm", "pt_exp", "te")
] + [f"facility_{g}_measures" for g in ("mort", "safety", "readm", "pt_exp", "te")] + [
    f"{g}_measures_{k}" for g in ("mort", "safety", "readm") for k in ("better", "no_different", "worse")
]


def stg_ipps_charges(loaded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Charge records with money and counts parsed; rows without hospital id or DRG dropped."""
    names = schemas.staged_names("ipps_charges")
    money = {"avg_submtd_cvrd_chrg", "avg_tot_pymt_amt", "avg_mdcr_pymt_amt"}
    cols = []
    for raw, staged in names.items():
        if raw == "tot_dschrgs":
            cols.append(C.parse_whole(raw).alias(staged))
        elif raw in money:
            cols.append(C.parse_amount(raw).alias(staged))
        else:
            cols.append(F.col(raw).alias(staged))
    return loaded.where(F.col("rndrng_prvdr_ccn").isNotNull() & F.col("drg_cd").isNotNull()).select(*cols, *keep)


def stg_hospitals(loaded: DataFrame, corrected: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Hospital records with ownership classified and yes/no and rating fields normalised.

    ``corrected`` tests non-profit before the PROFIT substring and reads
    unreadable counts as NULL instead of failing the query.
    """
    names = schemas.staged_names("hospital_general_info")
    cols = []
    for raw, staged in names.items():
        v = F.col(raw)
        if staged == "hospital_ownership":
            e = C.classify_ownership(v, corrected=corrected)
        elif staged == "emergency_services":
            u = F.upper(v)
            e = F.when(u == "YES", "Yes").when(u == "NO", "No")
        elif staged == "birthing_friendly":
            u = F.upper(v)
            e = F.when(u == "Y", "Yes").when(u == "N", "No")
        elif staged == "hospital_overall_rating":
            e = F.when(v.isin("1", "2", "3", "4", "5"), v.cast("bigint"))
        elif staged in HOSPITAL_COUNT_COLUMNS:
            e = C.parse_count(v, strict=not corrected)
        else:
            e = v
        cols.append(e.alias(staged))
    return loaded.where(F.col("facility_id").isNotNull()).select(*cols, *keep)


def stg_readmissions(loaded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readmission records: N/A as missing, counts rounded, lenient month/day/year dates."""
    return loaded.where(F.col("facility_id").isNotNull() & F.col("measure_name").isNotNull()).select(
        F.col("facility_name"),
        F.col("facility_id"),
        F.col("state"),
        F.col("measure_name"),
        C.parse_rounded("number_of_discharges").alias("number_of_discharges"),
        F.col("footnote"),
        C.parse_decimal("excess_readmission_ratio", 10, 4).alias("excess_readmission_ratio"),
        C.parse_decimal("predicted_readmission_rate", 10, 4).alias("predicted_readmission_rate"),
        C.parse_decimal("expected_readmission_rate", 10, 4).alias("expected_readmission_rate"),
        C.parse_rounded("number_of_readmissions").alias("number_of_readmissions"),
        C.parse_mdy("start_date").alias("start_date"),
        C.parse_mdy("end_date").alias("end_date"),
        *keep,
    )
