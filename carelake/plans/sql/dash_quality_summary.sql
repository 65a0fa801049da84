-- One-row data-quality tile.
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE has_data_quality_issues) AS records_with_issues,
       count(*) FILTER (WHERE has_orphaned_hospital) AS orphaned_records,
       count(*) FILTER (WHERE data_quality_flag_covered_charges_issue) AS covered_charges_issues,
       count(*) FILTER (WHERE data_quality_flag_capped_charges) AS capped_charges,
       count(*) FILTER (WHERE data_quality_flag_capped_markup_ratio) AS capped_markup_ratios,
       round(100.0 * count(*) FILTER (WHERE has_data_quality_issues) / count(*), 2) AS quality_issue_percentage
FROM fct_inpatient_charges
