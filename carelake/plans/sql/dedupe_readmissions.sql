-- One readmission record per hospital, measure and period: most discharges, then most readmissions.
WITH kept AS (
    SELECT * FROM stg_readmissions
    WHERE excess_readmission_ratio IS NOT NULL AND number_of_discharges > 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY facility_id, measure_name, coalesce(start_date, DATE '1900-01-01'),
                     coalesce(end_date, DATE '1900-01-01')
        ORDER BY number_of_discharges DESC, number_of_readmissions DESC NULLS LAST,
                 excess_readmission_ratio, predicted_readmission_rate, expected_readmission_rate,
                 state NULLS LAST, facility_name NULLS LAST, footnote NULLS LAST) AS rn
    FROM kept
)
SELECT facility_id, facility_name, state, measure_name, number_of_discharges, number_of_readmissions,
       excess_readmission_ratio, predicted_readmission_rate, expected_readmission_rate, start_date, end_date,
       footnote
FROM ranked WHERE rn = 1
