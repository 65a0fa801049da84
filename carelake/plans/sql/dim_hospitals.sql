-- Hospital dimension: one current row per staged row, stamped with the latest hospital landing time.
SELECT
    md5(coalesce(CAST(facility_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS hospital_key,
    md5(coalesce(CAST(facility_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(CAST(hospital_ownership AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(CAST(hospital_overall_rating AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(CAST(emergency_services AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS scd_id,
    facility_id, facility_name, address, city, state, zip_code, county, telephone_number, hospital_type,
    hospital_ownership, emergency_services, birthing_friendly, hospital_overall_rating, rating_footnote,
    mort_group_measure_count, facility_mort_measures, mort_measures_better, mort_measures_no_different,
    mort_measures_worse, safety_group_measure_count, facility_safety_measures, safety_measures_better,
    safety_measures_no_different, safety_measures_worse, readm_group_measure_count, facility_readm_measures,
    readm_measures_better, readm_measures_no_different, readm_measures_worse, pt_exp_group_measure_count,
    facility_pt_exp_measures, te_group_measure_count, facility_te_measures,
    (SELECT CAST(max(_loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM hospital_general_info) AS valid_from,
    TIMESTAMP '9999-12-31 00:00:00' AS valid_to,
    true AS is_current
FROM stg_hospitals
