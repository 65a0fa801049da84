-- Distinct readmission rows with an out-of-range ratio or rate.
SELECT DISTINCT readmission_key, facility_id, measure_name, excess_readmission_ratio, predicted_readmission_rate,
       expected_readmission_rate
FROM fct_readmissions
WHERE excess_readmission_ratio < 0 OR excess_readmission_ratio > 5 OR predicted_readmission_rate < 0
   OR predicted_readmission_rate > 100 OR expected_readmission_rate < 0 OR expected_readmission_rate > 100
