-- Loaded readmissions records: over-wide records removed, fields trimmed, NULL tokens as NULL.
SELECT
    CASE WHEN trim(facility_name) IN ('NULL', 'null', '') THEN NULL ELSE trim(facility_name) END AS facility_name,
    CASE WHEN trim(facility_id) IN ('NULL', 'null', '') THEN NULL ELSE trim(facility_id) END AS facility_id,
    CASE WHEN trim(state) IN ('NULL', 'null', '') THEN NULL ELSE trim(state) END AS state,
    CASE WHEN trim(measure_name) IN ('NULL', 'null', '') THEN NULL ELSE trim(measure_name) END AS measure_name,
    CASE WHEN trim(number_of_discharges) IN ('NULL', 'null', '') THEN NULL ELSE trim(number_of_discharges) END AS number_of_discharges,
    CASE WHEN trim(footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(footnote) END AS footnote,
    CASE WHEN trim(excess_readmission_ratio) IN ('NULL', 'null', '') THEN NULL ELSE trim(excess_readmission_ratio) END AS excess_readmission_ratio,
    CASE WHEN trim(predicted_readmission_rate) IN ('NULL', 'null', '') THEN NULL ELSE trim(predicted_readmission_rate) END AS predicted_readmission_rate,
    CASE WHEN trim(expected_readmission_rate) IN ('NULL', 'null', '') THEN NULL ELSE trim(expected_readmission_rate) END AS expected_readmission_rate,
    CASE WHEN trim(number_of_readmissions) IN ('NULL', 'null', '') THEN NULL ELSE trim(number_of_readmissions) END AS number_of_readmissions,
    CASE WHEN trim(start_date) IN ('NULL', 'null', '') THEN NULL ELSE trim(start_date) END AS start_date,
    CASE WHEN trim(end_date) IN ('NULL', 'null', '') THEN NULL ELSE trim(end_date) END AS end_date,
    _source_file,
    _loaded_at
FROM readmissions
WHERE NOT (
        false
        OR coalesce(length(trim(facility_name)) > 500, false)
        OR coalesce(length(trim(facility_id)) > 50, false)
        OR coalesce(length(trim(state)) > 10, false)
        OR coalesce(length(trim(measure_name)) > 200, false)
        OR coalesce(length(trim(number_of_discharges)) > 50, false)
        OR coalesce(length(trim(footnote)) > 1000, false)
        OR coalesce(length(trim(excess_readmission_ratio)) > 50, false)
        OR coalesce(length(trim(predicted_readmission_rate)) > 50, false)
        OR coalesce(length(trim(expected_readmission_rate)) > 50, false)
        OR coalesce(length(trim(number_of_readmissions)) > 50, false)
        OR coalesce(length(trim(start_date)) > 50, false)
        OR coalesce(length(trim(end_date)) > 50, false)
)
