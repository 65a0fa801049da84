-- Per hospital readmission totals over undeduplicated staged records.
SELECT facility_id, facility_name, state,
       count(DISTINCT measure_name) AS measure_count,
       sum(number_of_discharges) AS total_discharges,
       sum(number_of_readmissions) AS total_readmissions,
       (CAST(sum(excess_readmission_ratio) AS DOUBLE) / count(excess_readmission_ratio)) AS avg_excess_readmission_ratio,
       (CAST(sum(predicted_readmission_rate) AS DOUBLE) / count(predicted_readmission_rate)) AS avg_predicted_rate,
       (CAST(sum(expected_readmission_rate) AS DOUBLE) / count(expected_readmission_rate)) AS avg_expected_rate,
       CAST(sum(excess_readmission_ratio * number_of_discharges) AS DOUBLE)
           / CAST(sum(number_of_discharges) AS DOUBLE) AS weighted_excess_ratio
FROM stg_readmissions
WHERE excess_readmission_ratio IS NOT NULL AND number_of_discharges > 0
GROUP BY facility_id, facility_name, state
