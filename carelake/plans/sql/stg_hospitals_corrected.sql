-- Hospital staging with non-profit tested before PROFIT and unreadable counts as NULL.
SELECT
    facility_id,
    facility_name,
    address,
    city_town AS city,
    state,
    zip_code,
    county_parish AS county,
    telephone_number,
    hospital_type,
    CASE
        WHEN upper(hospital_ownership) LIKE '%GOVERNMENT%' OR upper(hospital_ownership) LIKE '%FEDERAL%'
            OR upper(hospital_ownership) LIKE '%STATE%' OR upper(hospital_ownership) LIKE '%LOCAL%' THEN 'Government'
        WHEN upper(hospital_ownership) LIKE '%VOLUNTARY%' OR upper(hospital_ownership) LIKE '%NON-PROFIT%'
            OR upper(hospital_ownership) LIKE '%NONPROFIT%' THEN 'Voluntary non-profit'
        WHEN upper(hospital_ownership) LIKE '%PROPRIETARY%' OR upper(hospital_ownership) LIKE '%PROFIT%' THEN 'Proprietary'
        WHEN upper(hospital_ownership) LIKE '%PHYSICIAN%' THEN 'Physician'
        WHEN upper(hospital_ownership) LIKE '%TRIBAL%' THEN 'Tribal'
        ELSE 'Unknown'
    END AS hospital_ownership,
    CASE upper(emergency_services) WHEN 'YES' THEN 'Yes' WHEN 'NO' THEN 'No' END AS emergency_services,
    CASE upper(meets_criteria_for_birthing_friendly_designation) WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' END
        AS birthing_friendly,
    CASE WHEN hospital_overall_rating IN ('1', '2', '3', '4', '5') THEN CAST(hospital_overall_rating AS BIGINT) END
        AS hospital_overall_rating,
    hospital_overall_rating_footnote AS rating_footnote,
    TRY_CAST(mort_group_measure_count AS BIGINT) AS mort_group_measure_count,
    TRY_CAST(count_of_facility_mort_measures AS BIGINT) AS facility_mort_measures,
    TRY_CAST(count_of_mort_measures_better AS BIGINT) AS mort_measures_better,
    TRY_CAST(count_of_mort_measures_no_different AS BIGINT) AS mort_measures_no_different,
    TRY_CAST(count_of_mort_measures_worse AS BIGINT) AS mort_measures_worse,
    mort_group_footnote AS mort_footnote,
    TRY_CAST(safety_group_measure_count AS BIGINT) AS safety_group_measure_count,
    TRY_CAST(count_of_facility_safety_measures AS BIGINT) AS facility_safety_measures,
    TRY_CAST(count_of_safety_measures_better AS BIGINT) AS safety_measures_better,
    TRY_CAST(count_of_safety_measures_no_different AS BIGINT) AS safety_measures_no_different,
    TRY_CAST(count_of_safety_measures_worse AS BIGINT) AS safety_measures_worse,
    safety_group_footnote AS safety_footnote,
    TRY_CAST(readm_group_measure_count AS BIGINT) AS readm_group_measure_count,
    TRY_CAST(count_of_facility_readm_measures AS BIGINT) AS facility_readm_measures,
    TRY_CAST(count_of_readm_measures_better AS BIGINT) AS readm_measures_better,
    TRY_CAST(count_of_readm_measures_no_different AS BIGINT) AS readm_measures_no_different,
    TRY_CAST(count_of_readm_measures_worse AS BIGINT) AS readm_measures_worse,
    readm_group_footnote AS readm_footnote,
    TRY_CAST(pt_exp_group_measure_count AS BIGINT) AS pt_exp_group_measure_count,
    TRY_CAST(count_of_facility_pt_exp_measures AS BIGINT) AS facility_pt_exp_measures,
    pt_exp_group_footnote AS pt_exp_footnote,
    TRY_CAST(te_group_measure_count AS BIGINT) AS te_group_measure_count,
    TRY_CAST(count_of_facility_te_measures AS BIGINT) AS facility_te_measures,
    te_group_footnote AS te_footnote
FROM loaded_hospital_general_info
WHERE facility_id IS NOT NULL
