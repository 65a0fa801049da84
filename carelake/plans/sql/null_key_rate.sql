-- Rows with and without a hospital key.
SELECT count(*) AS total_records, count(hospital_key) AS records_with_key,
       count(*) - count(hospital_key) AS null_hospital_key_count,
       round(100.0 * (count(*) - count(hospital_key)) / count(*), 2) AS null_percentage
FROM fct_inpatient_charges
