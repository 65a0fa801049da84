-- Loaded hospital_general_info records: over-wide records removed, fields trimmed, NULL tokens as NULL.
SELECT
    CASE WHEN trim(facility_id) IN ('NULL', 'null', '') THEN NULL ELSE trim(facility_id) END AS facility_id,
    CASE WHEN trim(facility_name) IN ('NULL', 'null', '') THEN NULL ELSE trim(facility_name) END AS facility_name,
    CASE WHEN trim(address) IN ('NULL', 'null', '') THEN NULL ELSE trim(address) END AS address,
    CASE WHEN trim(city_town) IN ('NULL', 'null', '') THEN NULL ELSE trim(city_town) END AS city_town,
    CASE WHEN trim(state) IN ('NULL', 'null', '') THEN NULL ELSE trim(state) END AS state,
    CASE WHEN trim(zip_code) IN ('NULL', 'null', '') THEN NULL ELSE trim(zip_code) END AS zip_code,
    CASE WHEN trim(county_parish) IN ('NULL', 'null', '') THEN NULL ELSE trim(county_parish) END AS county_parish,
    CASE WHEN trim(telephone_number) IN ('NULL', 'null', '') THEN NULL ELSE trim(telephone_number) END AS telephone_number,
    CASE WHEN trim(hospital_type) IN ('NULL', 'null', '') THEN NULL ELSE trim(hospital_type) END AS hospital_type,
    CASE WHEN trim(hospital_ownership) IN ('NULL', 'null', '') THEN NULL ELSE trim(hospital_ownership) END AS hospital_ownership,
    CASE WHEN trim(emergency_services) IN ('NULL', 'null', '') THEN NULL ELSE trim(emergency_services) END AS emergency_services,
    CASE WHEN trim(meets_criteria_for_birthing_friendly_designation) IN ('NULL', 'null', '') THEN NULL ELSE trim(meets_criteria_for_birthing_friendly_designation) END AS meets_criteria_for_birthing_friendly_designation,
    CASE WHEN trim(hospital_overall_rating) IN ('NULL', 'null', '') THEN NULL ELSE trim(hospital_overall_rating) END AS hospital_overall_rating,
    CASE WHEN trim(hospital_overall_rating_footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(hospital_overall_rating_footnote) END AS hospital_overall_rating_footnote,
    CASE WHEN trim(mort_group_measure_count) IN ('NULL', 'null', '') THEN NULL ELSE trim(mort_group_measure_count) END AS mort_group_measure_count,
    CASE WHEN trim(count_of_facility_mort_measures) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_facility_mort_measures) END AS count_of_facility_mort_measures,
    CASE WHEN trim(count_of_mort_measures_better) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_mort_measures_better) END AS count_of_mort_measures_better,
    CASE WHEN trim(count_of_mort_measures_no_different) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_mort_measures_no_different) END AS count_of_mort_measures_no_different,
    CASE WHEN trim(count_of_mort_measures_worse) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_mort_measures_worse) END AS count_of_mort_measures_worse,
    CASE WHEN trim(mort_group_footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(mort_group_footnote) END AS mort_group_footnote,
    CASE WHEN trim(safety_group_measure_count) IN ('NULL', 'null', '') THEN NULL ELSE trim(safety_group_measure_count) END AS safety_group_measure_count,
    CASE WHEN trim(count_of_facility_safety_measures) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_facility_safety_measures) END AS count_of_facility_safety_measures,
    CASE WHEN trim(count_of_safety_measures_better) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_safety_measures_better) END AS count_of_safety_measures_better,
    CASE WHEN trim(count_of_safety_measures_no_different) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_safety_measures_no_different) END AS count_of_safety_measures_no_different,
    CASE WHEN trim(count_of_safety_measures_worse) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_safety_measures_worse) END AS count_of_safety_measures_worse,
    CASE WHEN trim(safety_group_footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(safety_group_footnote) END AS safety_group_footnote,
    CASE WHEN trim(readm_group_measure_count) IN ('NULL', 'null', '') THEN NULL ELSE trim(readm_group_measure_count) END AS readm_group_measure_count,
    CASE WHEN trim(count_of_facility_readm_measures) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_facility_readm_measures) END AS count_of_facility_readm_measures,
    CASE WHEN trim(count_of_readm_measures_better) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_readm_measures_better) END AS count_of_readm_measures_better,
    CASE WHEN trim(count_of_readm_measures_no_different) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_readm_measures_no_different) END AS count_of_readm_measures_no_different,
    CASE WHEN trim(count_of_readm_measures_worse) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_readm_measures_worse) END AS count_of_readm_measures_worse,
    CASE WHEN trim(readm_group_footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(readm_group_footnote) END AS readm_group_footnote,
    CASE WHEN trim(pt_exp_group_measure_count) IN ('NULL', 'null', '') THEN NULL ELSE trim(pt_exp_group_measure_count) END AS pt_exp_group_measure_count,
    CASE WHEN trim(count_of_facility_pt_exp_measures) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_facility_pt_exp_measures) END AS count_of_facility_pt_exp_measures,
    CASE WHEN trim(pt_exp_group_footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(pt_exp_group_footnote) END AS pt_exp_group_footnote,
    CASE WHEN trim(te_group_measure_count) IN ('NULL', 'null', '') THEN NULL ELSE trim(te_group_measure_count) END AS te_group_measure_count,
    CASE WHEN trim(count_of_facility_te_measures) IN ('NULL', 'null', '') THEN NULL ELSE trim(count_of_facility_te_measures) END AS count_of_facility_te_measures,
    CASE WHEN trim(te_group_footnote) IN ('NULL', 'null', '') THEN NULL ELSE trim(te_group_footnote) END AS te_group_footnote,
    _source_file,
    _loaded_at
FROM hospital_general_info
WHERE NOT (
        false
        OR coalesce(length(trim(facility_id)) > 50, false)
        OR coalesce(length(trim(facility_name)) > 500, false)
        OR coalesce(length(trim(address)) > 500, false)
        OR coalesce(length(trim(city_town)) > 200, false)
        OR coalesce(length(trim(state)) > 10, false)
        OR coalesce(length(trim(zip_code)) > 10, false)
        OR coalesce(length(trim(county_parish)) > 200, false)
        OR coalesce(length(trim(telephone_number)) > 50, false)
        OR coalesce(length(trim(hospital_type)) > 200, false)
        OR coalesce(length(trim(hospital_ownership)) > 200, false)
        OR coalesce(length(trim(emergency_services)) > 10, false)
        OR coalesce(length(trim(meets_criteria_for_birthing_friendly_designation)) > 10, false)
        OR coalesce(length(trim(hospital_overall_rating)) > 10, false)
        OR coalesce(length(trim(hospital_overall_rating_footnote)) > 1000, false)
        OR coalesce(length(trim(mort_group_measure_count)) > 10, false)
        OR coalesce(length(trim(count_of_facility_mort_measures)) > 10, false)
        OR coalesce(length(trim(count_of_mort_measures_better)) > 10, false)
        OR coalesce(length(trim(count_of_mort_measures_no_different)) > 10, false)
        OR coalesce(length(trim(count_of_mort_measures_worse)) > 10, false)
        OR coalesce(length(trim(mort_group_footnote)) > 1000, false)
        OR coalesce(length(trim(safety_group_measure_count)) > 10, false)
        OR coalesce(length(trim(count_of_facility_safety_measures)) > 10, false)
        OR coalesce(length(trim(count_of_safety_measures_better)) > 10, false)
        OR coalesce(length(trim(count_of_safety_measures_no_different)) > 10, false)
        OR coalesce(length(trim(count_of_safety_measures_worse)) > 10, false)
        OR coalesce(length(trim(safety_group_footnote)) > 1000, false)
        OR coalesce(length(trim(readm_group_measure_count)) > 10, false)
        OR coalesce(length(trim(count_of_facility_readm_measures)) > 10, false)
        OR coalesce(length(trim(count_of_readm_measures_better)) > 10, false)
        OR coalesce(length(trim(count_of_readm_measures_no_different)) > 10, false)
        OR coalesce(length(trim(count_of_readm_measures_worse)) > 10, false)
        OR coalesce(length(trim(readm_group_footnote)) > 1000, false)
        OR coalesce(length(trim(pt_exp_group_measure_count)) > 10, false)
        OR coalesce(length(trim(count_of_facility_pt_exp_measures)) > 10, false)
        OR coalesce(length(trim(pt_exp_group_footnote)) > 1000, false)
        OR coalesce(length(trim(te_group_measure_count)) > 10, false)
        OR coalesce(length(trim(count_of_facility_te_measures)) > 10, false)
        OR coalesce(length(trim(te_group_footnote)) > 1000, false)
)
