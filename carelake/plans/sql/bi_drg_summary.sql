-- Per DRG extract with exact median charge.
SELECT d.drg_key, d.drg_code, d.drg_description, d.drg_category_description,
       count(DISTINCT f.charge_key) AS total_charge_records,
       count(DISTINCT f.hospital_key) AS hospital_count,
       sum(f.total_discharges) AS total_discharges,
       sum(f.total_covered_charges) AS total_covered_charges,
       sum(f.total_payments) AS total_payments,
       sum(f.total_medicare_payments) AS total_medicare_payments,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_covered_charges,
       (CAST(sum(f.avg_total_payment) AS DOUBLE) / count(f.avg_total_payment)) AS avg_total_payment,
       (CAST(sum(f.avg_medicare_payment) AS DOUBLE) / count(f.avg_medicare_payment)) AS avg_medicare_payment,
       avg(f.markup_ratio) AS avg_markup_ratio,
       min(f.avg_covered_charges) AS min_charge,
       max(f.avg_covered_charges) AS max_charge,
       quantile_cont(CAST(f.avg_covered_charges AS DOUBLE), 0.5) AS median_charge,
       count(*) FILTER (WHERE f.has_data_quality_issues) AS records_with_quality_issues
FROM fct_inpatient_charges f JOIN dim_drg_codes d ON f.drg_key = d.drg_key
GROUP BY d.drg_key, d.drg_code, d.drg_description, d.drg_category_description
ORDER BY total_covered_charges DESC
