-- Distinct hospital ids in the fact, in the current dimension and among orphan rows.
SELECT 'Charges table' AS source, count(DISTINCT hospital_id) AS unique_hospital_ids FROM fct_inpatient_charges
UNION ALL
SELECT 'dim_hospitals (current)', count(DISTINCT facility_id) FROM dim_hospitals WHERE is_current
UNION ALL
SELECT 'Charges with NULL hospital_key', count(DISTINCT hospital_id) FROM fct_inpatient_charges
WHERE hospital_key IS NULL
