-- Headline tile over the whole charge fact.
SELECT
    count(DISTINCT charge_key) AS total_charge_records,
    sum(total_discharges) AS total_discharges,
    sum(total_covered_charges) AS total_charges,
    (CAST(sum(avg_covered_charges) AS DOUBLE) / count(avg_covered_charges)) AS avg_charge_per_discharge,
    avg(markup_ratio) AS avg_markup_ratio,
    count(DISTINCT hospital_key) AS hospital_count,
    count(DISTINCT drg_key) AS drg_count,
    count(*) FILTER (WHERE has_data_quality_issues) AS records_with_quality_issues,
    round(100.0 * count(*) FILTER (WHERE has_data_quality_issues) / count(*), 2) AS quality_issue_percentage
FROM fct_inpatient_charges
