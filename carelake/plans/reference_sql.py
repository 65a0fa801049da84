"""Reference SQL for the marts and reports, written independently of the Spark code.

Each ``sql/<name>.sql`` file is one SELECT over the landed tables or over other
named relations.  ``reference_sql(name)`` chains a relation with everything it
reads into one ``WITH`` statement that DuckDB runs over the landed Parquet
tables registered as views under their table names.  The test suite compares
every Spark job with its reference statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# The relations each reference statement reads (besides the landed tables).
READS: dict[str, list[str]] = {
    "loaded_ipps_charges": [],
    "loaded_hospital_general_info": [],
    "loaded_readmissions": [],
    "table_row_counts": ["loaded_ipps_charges", "loaded_hospital_general_info", "loaded_readmissions"],
    "stg_ipps_charges": ["loaded_ipps_charges"],
    "stg_hospitals": ["loaded_hospital_general_info"],
    "stg_readmissions": ["loaded_readmissions"],
    "dim_hospitals": ["stg_hospitals"],
    "dim_drg_codes": ["stg_ipps_charges"],
    "dim_geography": ["stg_ipps_charges", "stg_hospitals"],
    "dim_geography_corrected": ["dim_geography"],
    "fct_inpatient_charges": ["stg_ipps_charges", "dim_hospitals", "dim_drg_codes", "dim_geography"],
    "dedupe_readmissions": ["stg_readmissions"],
    "readmission_sequence_ids": ["dedupe_readmissions"],
    "state_representative_geography": ["dim_geography"],
    "fct_readmissions": ["dedupe_readmissions", "readmission_sequence_ids", "dim_hospitals",
                         "state_representative_geography"],
    "fct_hospital_summary": ["fct_inpatient_charges", "fct_readmissions", "dim_hospitals"],
    "fct_state_summary": ["fct_hospital_summary", "dim_hospitals", "dim_geography"],
    "fct_state_summary_corrected": ["fct_hospital_summary", "dim_hospitals", "dim_geography"],
    "int_charges_quality_merged": ["stg_ipps_charges", "stg_hospitals"],
    "hospital_cost_totals": ["stg_ipps_charges"],
    "state_cost_statistics": ["hospital_cost_totals"],
    "hospital_readmission_totals": ["stg_readmissions"],
    "state_readmission_statistics": ["hospital_readmission_totals"],
    "int_hospital_cost_metrics": ["hospital_cost_totals", "state_cost_statistics"],
    "int_readmission_analysis": ["hospital_readmission_totals", "state_readmission_statistics"],
    "dash_kpis": ["fct_inpatient_charges"],
    "dash_top_hospitals": ["fct_inpatient_charges", "dim_hospitals"],
    "dash_by_ownership": ["fct_inpatient_charges", "dim_hospitals"],
    "dash_top_drgs": ["fct_inpatient_charges", "dim_drg_codes"],
    "dash_by_drg_category": ["fct_inpatient_charges", "dim_drg_codes"],
    "dash_by_state": ["fct_inpatient_charges", "dim_geography"],
    "dash_urban_rural": ["fct_inpatient_charges", "dim_geography"],
    "dash_quality_vs_cost": ["fct_inpatient_charges", "fct_readmissions", "dim_hospitals"],
    "dash_quality_vs_cost_corrected": ["fct_inpatient_charges", "fct_readmissions", "dim_hospitals"],
    "dash_top_readmission_rates": ["fct_readmissions", "dim_hospitals"],
    "dash_quality_summary": ["fct_inpatient_charges"],
    "dash_top_orphans": ["fct_inpatient_charges"],
    "bi_charges_wide": ["fct_inpatient_charges", "dim_hospitals", "dim_drg_codes", "dim_geography"],
    "bi_readmissions_wide": ["fct_readmissions", "dim_hospitals", "dim_geography"],
    "bi_drg_summary": ["fct_inpatient_charges", "dim_drg_codes"],
    "bi_hospital_summary": ["fct_inpatient_charges", "dim_hospitals", "dim_geography"],
    "drg_charge_percentiles": ["fct_inpatient_charges"],
    "cost_quality_correlation": ["fct_hospital_summary", "dim_hospitals"],
    "ownership_statistics": ["fct_hospital_summary", "dim_hospitals"],
    "ownership_impact": ["ownership_statistics"],
    "geographic_efficiency": ["fct_state_summary"],
    "orphan_status": ["fct_inpatient_charges", "dim_hospitals"],
    "key_coverage": ["fct_inpatient_charges", "dim_hospitals"],
    "null_key_rate": ["fct_inpatient_charges"],
    "assert_business_rules": ["fct_inpatient_charges", "fct_readmissions"],
    "assert_positive_charges": ["fct_inpatient_charges"],
    "assert_readmission_ratio_valid": ["fct_readmissions"],
    "assert_valid_ratings": ["dim_hospitals"],
    "split_load_rejects": [],
    "load_raw_tables": [],
    "stg_hospitals_corrected": ["loaded_hospital_general_info"],
    "fct_readmissions_stable_keys": ["dedupe_readmissions", "dim_hospitals", "state_representative_geography"],
    "validate_charge_suite": ["fct_inpatient_charges"],
    "validation_summary": ["validate_charge_suite"],
    "quality_category_scores": ["validate_charge_suite"],
    "orphan_foreign_keys": ["fct_inpatient_charges", "fct_readmissions", "fct_hospital_summary", "dim_hospitals",
                            "dim_drg_codes"],
    "duplicate_keys": ["stg_hospitals", "dim_hospitals", "dim_drg_codes", "dim_geography", "fct_inpatient_charges",
                       "fct_readmissions", "fct_hospital_summary", "fct_state_summary"],
    "orphan_source_trace": ["fct_inpatient_charges", "stg_hospitals"],
    "profile_columns": ["fct_inpatient_charges"],
    "validate_profile_checks": ["fct_inpatient_charges"],
    "cost_quality_correlation_corrected": ["fct_hospital_summary", "dim_hospitals"],
    "quality_scorecard": ["validate_charge_suite"],
    "dash_monthly_trend": ["fct_inpatient_charges"],
    "load_manifest": [],
    "charge_outliers": ["stg_ipps_charges"],
    "charge_pivot_cube": ["stg_ipps_charges", "stg_hospitals_corrected"],
    "validate_filtered_checks": ["fct_inpatient_charges", "dim_hospitals", "stg_ipps_charges", "stg_hospitals", "stg_readmissions"],
    "dim_dates": [],
}


def available() -> list[str]:
    return sorted(n for n in READS if (SQL_DIR / f"{n}.sql").exists())


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the landed tables."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in READS[n]:
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    visit(name)
    body = statement(name)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if not code.lstrip().upper().startswith("SELECT"):
        # A body with its own WITH clause becomes the last named relation.
        body = f"SELECT * FROM {name}"
    else:
        ordered = ordered[:-1]
    ctes = [f"{n} AS (\n{statement(n)}\n)" for n in ordered]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body
