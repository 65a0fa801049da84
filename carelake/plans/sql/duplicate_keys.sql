-- Repeated non-NULL key values across the tested keys.
SELECT 'stg_hospitals.facility_id' AS key_name, facility_id AS key_value, count(*) AS occurrences
FROM stg_hospitals WHERE facility_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_hospitals.hospital_key', hospital_key, count(*) FROM dim_hospitals
WHERE hospital_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_drg_codes.drg_key', drg_key, count(*) FROM dim_drg_codes
WHERE drg_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_drg_codes.drg_code', drg_code, count(*) FROM dim_drg_codes
WHERE drg_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_geography.geography_key', geography_key, count(*) FROM dim_geography
WHERE geography_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_inpatient_charges.charge_key', charge_key, count(*) FROM fct_inpatient_charges
WHERE charge_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_readmissions.readmission_key', readmission_key, count(*) FROM fct_readmissions
WHERE readmission_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_hospital_summary.hospital_key', hospital_key, count(*) FROM fct_hospital_summary
WHERE hospital_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fct_state_summary.state_summary_key', state_summary_key, count(*) FROM fct_state_summary
WHERE state_summary_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
