"""Fixed raw layouts of the three hospital files.

Every raw field is text.  Each dataset is described once, in file order, as
``(raw column, width, staged name)``; the width is the column size of the
landing table, and a trimmed value longer than that rejects the record.
Nothing here is ever inferred from the data: identifiers carry leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Inpatient charges: (raw column, width, staged name), in file order.
CHARGE_COLUMNS = [
    ("rndrng_prvdr_ccn", 50, "hospital_id"),
    ("rndrng_prvdr_org_name", 500, "hospital_name"),
    ("rndrng_prvdr_city", 200, "city"),
    ("rndrng_prvdr_st", 500, "street_address"),
    ("rndrng_prvdr_state_fips", 10, "state_fips_code"),
    ("rndrng_prvdr_zip5", 10, "zip_code"),
    ("rndrng_prvdr_state_abrvtn", 10, "state_abbreviation"),
    ("rndrng_prvdr_ruca", 10, "ruca_code"),
    ("rndrng_prvdr_ruca_desc", 200, "ruca_description"),
    ("drg_cd", 10, "drg_code"),
    ("drg_desc", 500, "drg_description"),
    ("tot_dschrgs", 50, "total_discharges"),
    ("avg_submtd_cvrd_chrg", 50, "avg_covered_charges"),
    ("avg_tot_pymt_amt", 50, "avg_total_payment"),
    ("avg_mdcr_pymt_amt", 50, "avg_medicare_payment"),
]

# Hospital general information: (raw column, width, staged name), in file order.
HOSPITAL_COLUMNS = [
    ("facility_id", 50, "facility_id"),
    ("facility_name", 500, "facility_name"),
    ("address", 500, "address"),
    ("city_town", 200, "city"),
    ("state", 10, "state"),
    ("zip_code", 10, "zip_code"),
    ("county_parish", 200, "county"),
    ("telephone_number", 50, "telephone_number"),
    ("hospital_type", 200, "hospital_type"),
    ("hospital_ownership", 200, "hospital_ownership"),
    ("emergency_services", 10, "emergency_services"),
    ("meets_criteria_for_birthing_friendly_designation", 10, "birthing_friendly"),
    ("hospital_overall_rating", 10, "hospital_overall_rating"),
    ("hospital_overall_rating_footnote", 1000, "rating_footnote"),
    ("mort_group_measure_count", 10, "mort_group_measure_count"),
    ("count_of_facility_mort_measures", 10, "facility_mort_measures"),
    ("count_of_mort_measures_better", 10, "mort_measures_better"),
    ("count_of_mort_measures_no_different", 10, "mort_measures_no_different"),
    ("count_of_mort_measures_worse", 10, "mort_measures_worse"),
    ("mort_group_footnote", 1000, "mort_footnote"),
    ("safety_group_measure_count", 10, "safety_group_measure_count"),
    ("count_of_facility_safety_measures", 10, "facility_safety_measures"),
    ("count_of_safety_measures_better", 10, "safety_measures_better"),
    ("count_of_safety_measures_no_different", 10, "safety_measures_no_different"),
    ("count_of_safety_measures_worse", 10, "safety_measures_worse"),
    ("safety_group_footnote", 1000, "safety_footnote"),
    ("readm_group_measure_count", 10, "readm_group_measure_count"),
    ("count_of_facility_readm_measures", 10, "facility_readm_measures"),
    ("count_of_readm_measures_better", 10, "readm_measures_better"),
    ("count_of_readm_measures_no_different", 10, "readm_measures_no_different"),
    ("count_of_readm_measures_worse", 10, "readm_measures_worse"),
    ("readm_group_footnote", 1000, "readm_footnote"),
    ("pt_exp_group_measure_count", 10, "pt_exp_group_measure_count"),
    ("count_of_facility_pt_exp_measures", 10, "facility_pt_exp_measures"),
    ("pt_exp_group_footnote", 1000, "pt_exp_footnote"),
    ("te_group_measure_count", 10, "te_group_measure_count"),
    ("count_of_facility_te_measures", 10, "facility_te_measures"),
    ("te_group_footnote", 1000, "te_footnote"),
]

# Header line of the monthly hospital CSV file, in file order.
HOSPITAL_CSV_HEADER = (
    "Facility ID,Facility Name,Address,City/Town,State,ZIP Code,County/Parish,"
    "Telephone Number,Hospital Type,Hospital Ownership,Emergency Services,"
    "Meets criteria for birthing friendly designation,Hospital overall rating,"
    "Hospital overall rating footnote,MORT Group Measure Count,"
    "Count of Facility MORT Measures,Count of MORT Measures Better,"
    "Count of MORT Measures No Different,Count of MORT Measures Worse,"
    "MORT Group Footnote,Safety Group Measure Count,Count of Facility Safety Measures,"
    "Count of Safety Measures Better,Count of Safety Measures No Different,"
    "Count of Safety Measures Worse,Safety Group Footnote,READM Group Measure Count,"
    "Count of Facility READM Measures,Count of READM Measures Better,"
    "Count of READM Measures No Different,Count of READM Measures Worse,"
    "READM Group Footnote,Pt Exp Group Measure Count,Count of Facility Pt Exp Measures,"
    "Pt Exp Group Footnote,TE Group Measure Count,Count of Facility TE Measures,"
    "TE Group Footnote"
)

# Hospital readmissions reduction measures: (raw column, width, staged name), in file order.
READMISSION_COLUMNS = [
    ("facility_name", 500, "facility_name"),
    ("facility_id", 50, "facility_id"),
    ("state", 10, "state"),
    ("measure_name", 200, "measure_name"),
    ("number_of_discharges", 50, "number_of_discharges"),
    ("footnote", 1000, "footnote"),
    ("excess_readmission_ratio", 50, "excess_readmission_ratio"),
    ("predicted_readmission_rate", 50, "predicted_readmission_rate"),
    ("expected_readmission_rate", 50, "expected_readmission_rate"),
    ("number_of_readmissions", 50, "number_of_readmissions"),
    ("start_date", 50, "start_date"),
    ("end_date", 50, "end_date"),
]

DATASETS = {
    "ipps_charges": CHARGE_COLUMNS,
    "hospital_general_info": HOSPITAL_COLUMNS,
    "readmissions": READMISSION_COLUMNS,
}

# The record id column of each dataset, used to name rejected records.
ID_COLUMNS = {
    "ipps_charges": "rndrng_prvdr_ccn",
    "hospital_general_info": "facility_id",
    "readmissions": "facility_id",
}

LANDING_COLUMNS = ["_source_file", "_loaded_at"]


def raw_columns(dataset: str) -> list[str]:
    return [name for name, _, _ in DATASETS[dataset]]


def widths(dataset: str) -> dict[str, int]:
    return {name: width for name, width, _ in DATASETS[dataset]}


def staged_names(dataset: str) -> dict[str, str]:
    return {name: staged for name, _, staged in DATASETS[dataset]}


def raw_schema(dataset: str, with_landing: bool = False) -> T.StructType:
    """All-text schema of a dataset in file order, optionally with landing columns."""
    fields = [T.StructField(name, T.StringType(), True) for name in raw_columns(dataset)]
    if with_landing:
        fields += [
            T.StructField("_source_file", T.StringType(), True),
            T.StructField("_loaded_at", T.TimestampType(), True),
        ]
    return T.StructType(fields)
