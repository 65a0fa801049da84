-- Checks that apply only to rows meeting a condition: rows in scope and failures among them.
WITH judged AS (
    SELECT 'charge_hospital_key' AS check_name, hospital_key NOT IN (SELECT hospital_key FROM dim_hospitals) AS failed
    FROM fct_inpatient_charges WHERE hospital_key IS NOT NULL
    UNION ALL
    SELECT 'charge_hospital', hospital_id NOT IN (SELECT facility_id FROM stg_hospitals)
    FROM stg_ipps_charges WHERE total_discharges > 0
    UNION ALL
    SELECT 'charge_range', coalesce(avg_covered_charges NOT BETWEEN 0 AND 9999999, false)
    FROM stg_ipps_charges WHERE total_discharges > 0
    UNION ALL
    SELECT 'readmission_hospital', facility_id NOT IN (SELECT facility_id FROM stg_hospitals)
    FROM stg_readmissions WHERE number_of_discharges >= 25
    UNION ALL
    SELECT 'readmission_ratio', excess_readmission_ratio IS NULL
    FROM stg_readmissions WHERE number_of_discharges >= 25
    UNION ALL
    SELECT 'rated_hospital_unique', count(*) OVER (PARTITION BY facility_id) > 1
    FROM stg_hospitals WHERE hospital_overall_rating IS NOT NULL
    UNION ALL
    SELECT 'rated_hospital_ownership', coalesce(hospital_ownership = 'Unknown', false)
    FROM stg_hospitals WHERE hospital_overall_rating IS NOT NULL
),
names AS (
    SELECT unnest(['charge_hospital_key', 'charge_hospital', 'charge_range', 'readmission_hospital', 'readmission_ratio',
                   'rated_hospital_unique', 'rated_hospital_ownership']) AS check_name
)
SELECT check_name, count(failed) AS rows_in_scope, count(*) FILTER (WHERE failed) AS failing_rows,
       count(*) FILTER (WHERE failed) = 0 AS success
FROM names LEFT JOIN judged USING (check_name)
GROUP BY check_name
