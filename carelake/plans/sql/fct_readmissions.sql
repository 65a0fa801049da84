-- Readmission fact with hospital, stand-in geography and calendar keys.
SELECT
    md5(d.facility_id || '-' || d.measure_name || '-' || coalesce(strftime(d.start_date, '%Y-%m-%d'), 'NULL') || '-'
        || coalesce(strftime(d.end_date, '%Y-%m-%d'), 'NULL') || '-' || CAST(q.unique_sequence_id AS VARCHAR))
        AS readmission_key,
    h.hospital_key,
    g.geography_key,
    CASE WHEN d.start_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' THEN d.start_date END AS start_date_key,
    CASE WHEN d.end_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' THEN d.end_date END AS end_date_key,
    d.facility_id,
    d.measure_name,
    CASE
        WHEN d.measure_name LIKE '%AMI%' THEN 'Acute Myocardial Infarction'
        WHEN d.measure_name LIKE '%HF%' THEN 'Heart Failure'
        WHEN d.measure_name LIKE '%PN%' THEN 'Pneumonia'
        WHEN d.measure_name LIKE '%COPD%' THEN 'COPD'
        WHEN d.measure_name LIKE '%CABG%' THEN 'Coronary Artery Bypass Graft'
        WHEN d.measure_name LIKE '%THA%' OR d.measure_name LIKE '%TKA%' THEN 'Hip/Knee Replacement'
        ELSE 'Other'
    END AS measure_category,
    d.number_of_discharges,
    d.number_of_readmissions,
    d.excess_readmission_ratio,
    d.predicted_readmission_rate,
    d.expected_readmission_rate,
    CAST(d.number_of_readmissions AS DOUBLE) / CAST(d.number_of_discharges AS DOUBLE) AS observed_readmission_rate,
    CASE WHEN d.excess_readmission_ratio < 1 THEN 'Better than Expected'
         WHEN d.excess_readmission_ratio = 1 THEN 'As Expected'
         WHEN d.excess_readmission_ratio > 1 THEN 'Worse than Expected'
         ELSE 'Unknown' END AS performance_category,
    d.start_date,
    d.end_date,
    d.footnote
FROM dedupe_readmissions d
JOIN readmission_sequence_ids q
    ON d.facility_id = q.facility_id AND d.measure_name = q.measure_name
    AND d.start_date IS NOT DISTINCT FROM q.start_date AND d.end_date IS NOT DISTINCT FROM q.end_date
LEFT JOIN (SELECT DISTINCT facility_id, hospital_key FROM dim_hospitals WHERE is_current) h
    ON d.facility_id = h.facility_id
LEFT JOIN state_representative_geography g ON d.state = g.state_abbreviation
