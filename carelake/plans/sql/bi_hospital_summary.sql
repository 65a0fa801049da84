-- Per current hospital extract over the literal fact x hospital x place join.
SELECT h.hospital_key, h.facility_id, h.facility_name, h.address, h.city, h.state, h.zip_code, h.county,
       h.telephone_number, h.hospital_type, h.hospital_ownership, h.emergency_services, h.birthing_friendly,
       h.hospital_overall_rating, h.rating_footnote, h.mort_group_measure_count, h.facility_mort_measures,
       h.mort_measures_better, h.mort_measures_no_different, h.mort_measures_worse, h.safety_group_measure_count,
       h.facility_safety_measures, h.safety_measures_better, h.safety_measures_no_different,
       h.safety_measures_worse, h.readm_group_measure_count, h.facility_readm_measures, h.readm_measures_better,
       h.readm_measures_no_different, h.readm_measures_worse,
       count(DISTINCT f.charge_key) AS total_charge_records,
       sum(f.total_discharges) AS total_discharges,
       sum(f.total_covered_charges) AS total_covered_charges,
       sum(f.total_payments) AS total_payments,
       sum(f.total_medicare_payments) AS total_medicare_payments,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge_per_discharge,
       (CAST(sum(f.avg_total_payment) AS DOUBLE) / count(f.avg_total_payment)) AS avg_total_payment,
       (CAST(sum(f.avg_medicare_payment) AS DOUBLE) / count(f.avg_medicare_payment)) AS avg_medicare_payment,
       avg(f.markup_ratio) AS avg_markup_ratio,
       count(*) FILTER (WHERE f.has_data_quality_issues) AS records_with_quality_issues,
       count(*) FILTER (WHERE f.has_orphaned_hospital) AS orphaned_records,
       round(100.0 * count(*) FILTER (WHERE f.has_data_quality_issues) / count(*), 2) AS quality_issue_percentage,
       count(DISTINCT f.drg_key) AS distinct_drg_count,
       max(g.urban_rural_classification) AS urban_rural_classification
FROM fct_inpatient_charges f
JOIN (SELECT * FROM dim_hospitals WHERE is_current) h ON f.hospital_key = h.hospital_key
LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
GROUP BY ALL
ORDER BY total_covered_charges DESC
