-- Fact keys with no parent row, per declared relationship.
SELECT 'fct_inpatient_charges.hospital_key' AS relationship, hospital_key AS child_value, count(*) AS child_rows
FROM fct_inpatient_charges WHERE hospital_key IS NOT NULL AND hospital_key NOT IN (SELECT hospital_key FROM dim_hospitals)
GROUP BY hospital_key
UNION ALL
SELECT 'fct_inpatient_charges.drg_key', drg_key, count(*) FROM fct_inpatient_charges
WHERE drg_key IS NOT NULL AND drg_key NOT IN (SELECT drg_key FROM dim_drg_codes) GROUP BY drg_key
UNION ALL
SELECT 'fct_readmissions.hospital_key', hospital_key, count(*) FROM fct_readmissions
WHERE hospital_key IS NOT NULL AND hospital_key NOT IN (SELECT hospital_key FROM dim_hospitals) GROUP BY hospital_key
UNION ALL
SELECT 'fct_hospital_summary.hospital_key', hospital_key, count(*) FROM fct_hospital_summary
WHERE hospital_key IS NOT NULL AND hospital_key NOT IN (SELECT hospital_key FROM dim_hospitals) GROUP BY hospital_key
