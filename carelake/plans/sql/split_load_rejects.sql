-- Every raw record with a field wider than its column, naming the first such column.
SELECT 'ipps_charges' AS dataset, _source_file, trim(rndrng_prvdr_ccn) AS record_id,
       CASE WHEN length(trim(rndrng_prvdr_ccn)) > 50 THEN 'rndrng_prvdr_ccn' WHEN length(trim(rndrng_prvdr_org_name)) > 500 THEN 'rndrng_prvdr_org_name' WHEN length(trim(rndrng_prvdr_city)) > 200 THEN 'rndrng_prvdr_city' WHEN length(trim(rndrng_prvdr_st)) > 500 THEN 'rndrng_prvdr_st' WHEN length(trim(rndrng_prvdr_state_fips)) > 10 THEN 'rndrng_prvdr_state_fips' WHEN length(trim(rndrng_prvdr_zip5)) > 10 THEN 'rndrng_prvdr_zip5' WHEN length(trim(rndrng_prvdr_state_abrvtn)) > 10 THEN 'rndrng_prvdr_state_abrvtn' WHEN length(trim(rndrng_prvdr_ruca)) > 10 THEN 'rndrng_prvdr_ruca' WHEN length(trim(rndrng_prvdr_ruca_desc)) > 200 THEN 'rndrng_prvdr_ruca_desc' WHEN length(trim(drg_cd)) > 10 THEN 'drg_cd' WHEN length(trim(drg_desc)) > 500 THEN 'drg_desc' WHEN length(trim(tot_dschrgs)) > 50 THEN 'tot_dschrgs' WHEN length(trim(avg_submtd_cvrd_chrg)) > 50 THEN 'avg_submtd_cvrd_chrg' WHEN length(trim(avg_tot_pymt_amt)) > 50 THEN 'avg_tot_pymt_amt' WHEN length(trim(avg_mdcr_pymt_amt)) > 50 THEN 'avg_mdcr_pymt_amt' END AS offending_column,
       CAST(CASE WHEN length(trim(rndrng_prvdr_ccn)) > 50 THEN 50 WHEN length(trim(rndrng_prvdr_org_name)) > 500 THEN 500 WHEN length(trim(rndrng_prvdr_city)) > 200 THEN 200 WHEN length(trim(rndrng_prvdr_st)) > 500 THEN 500 WHEN length(trim(rndrng_prvdr_state_fips)) > 10 THEN 10 WHEN length(trim(rndrng_prvdr_zip5)) > 10 THEN 10 WHEN length(trim(rndrng_prvdr_state_abrvtn)) > 10 THEN 10 WHEN length(trim(rndrng_prvdr_ruca)) > 10 THEN 10 WHEN length(trim(rndrng_prvdr_ruca_desc)) > 200 THEN 200 WHEN length(trim(drg_cd)) > 10 THEN 10 WHEN length(trim(drg_desc)) > 500 THEN 500 WHEN length(trim(tot_dschrgs)) > 50 THEN 50 WHEN length(trim(avg_submtd_cvrd_chrg)) > 50 THEN 50 WHEN length(trim(avg_tot_pymt_amt)) > 50 THEN 50 WHEN length(trim(avg_mdcr_pymt_amt)) > 50 THEN 50 END AS INTEGER) AS width,
       CAST(CASE WHEN length(trim(rndrng_prvdr_ccn)) > 50 THEN length(trim(rndrng_prvdr_ccn)) WHEN length(trim(rndrng_prvdr_org_name)) > 500 THEN length(trim(rndrng_prvdr_org_name)) WHEN length(trim(rndrng_prvdr_city)) > 200 THEN length(trim(rndrng_prvdr_city)) WHEN length(trim(rndrng_prvdr_st)) > 500 THEN length(trim(rndrng_prvdr_st)) WHEN length(trim(rndrng_prvdr_state_fips)) > 10 THEN length(trim(rndrng_prvdr_state_fips)) WHEN length(trim(rndrng_prvdr_zip5)) > 10 THEN length(trim(rndrng_prvdr_zip5)) WHEN length(trim(rndrng_prvdr_state_abrvtn)) > 10 THEN length(trim(rndrng_prvdr_state_abrvtn)) WHEN length(trim(rndrng_prvdr_ruca)) > 10 THEN length(trim(rndrng_prvdr_ruca)) WHEN length(trim(rndrng_prvdr_ruca_desc)) > 200 THEN length(trim(rndrng_prvdr_ruca_desc)) WHEN length(trim(drg_cd)) > 10 THEN length(trim(drg_cd)) WHEN length(trim(drg_desc)) > 500 THEN length(trim(drg_desc)) WHEN length(trim(tot_dschrgs)) > 50 THEN length(trim(tot_dschrgs)) WHEN length(trim(avg_submtd_cvrd_chrg)) > 50 THEN length(trim(avg_submtd_cvrd_chrg)) WHEN length(trim(avg_tot_pymt_amt)) > 50 THEN length(trim(avg_tot_pymt_amt)) WHEN length(trim(avg_mdcr_pymt_amt)) > 50 THEN length(trim(avg_mdcr_pymt_amt)) END AS INTEGER) AS actual_length
FROM ipps_charges
WHERE coalesce(length(trim(rndrng_prvdr_ccn)) > 50, false) OR coalesce(length(trim(rndrng_prvdr_org_name)) > 500, false) OR coalesce(length(trim(rndrng_prvdr_city)) > 200, false) OR coalesce(length(trim(rndrng_prvdr_st)) > 500, false) OR coalesce(length(trim(rndrng_prvdr_state_fips)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_zip5)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_state_abrvtn)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_ruca)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_ruca_desc)) > 200, false) OR coalesce(length(trim(drg_cd)) > 10, false) OR coalesce(length(trim(drg_desc)) > 500, false) OR coalesce(length(trim(tot_dschrgs)) > 50, false) OR coalesce(length(trim(avg_submtd_cvrd_chrg)) > 50, false) OR coalesce(length(trim(avg_tot_pymt_amt)) > 50, false) OR coalesce(length(trim(avg_mdcr_pymt_amt)) > 50, false)
UNION ALL
SELECT 'hospital_general_info' AS dataset, _source_file, trim(facility_id) AS record_id,
       CASE WHEN length(trim(facility_id)) > 50 THEN 'facility_id' WHEN length(trim(facility_name)) > 500 THEN 'facility_name' WHEN length(trim(address)) > 500 THEN 'address' WHEN length(trim(city_town)) > 200 THEN 'city_town' WHEN length(trim(state)) > 10 THEN 'state' WHEN length(trim(zip_code)) > 10 THEN 'zip_code' WHEN length(trim(county_parish)) > 200 THEN 'county_parish' WHEN length(trim(telephone_number)) > 50 THEN 'telephone_number' WHEN length(trim(hospital_type)) > 200 THEN 'hospital_type' WHEN length(trim(hospital_ownership)) > 200 THEN 'hospital_ownership' WHEN length(trim(emergency_services)) > 10 THEN 'emergency_services' WHEN length(trim(meets_criteria_for_birthing_friendly_designation)) > 10 THEN 'meets_criteria_for_birthing_friendly_designation' WHEN length(trim(hospital_overall_rating)) > 10 THEN 'hospital_overall_rating' WHEN length(trim(hospital_overall_rating_footnote)) > 1000 THEN 'hospital_overall_rating_footnote' WHEN length(trim(mort_group_measure_count)) > 10 THEN 'mort_group_measure_count' WHEN length(trim(count_of_facility_mort_measures)) > 10 THEN 'count_of_facility_mort_measures' WHEN length(trim(count_of_mort_measures_better)) > 10 THEN 'count_of_mort_measures_better' WHEN length(trim(count_of_mort_measures_no_different)) > 10 THEN 'count_of_mort_measures_no_different' WHEN length(trim(count_of_mort_measures_worse)) > 10 THEN 'count_of_mort_measures_worse' WHEN length(trim(mort_group_footnote)) > 1000 THEN 'mort_group_footnote' WHEN length(trim(safety_group_measure_count)) > 10 THEN 'safety_group_measure_count' WHEN length(trim(count_of_facility_safety_measures)) > 10 THEN 'count_of_facility_safety_measures' WHEN length(trim(count_of_safety_measures_better)) > 10 THEN 'count_of_safety_measures_better' WHEN length(trim(count_of_safety_measures_no_different)) > 10 THEN 'count_of_safety_measures_no_different' WHEN length(trim(count_of_safety_measures_worse)) > 10 THEN 'count_of_safety_measures_worse' WHEN length(trim(safety_group_footnote)) > 1000 THEN 'safety_group_footnote' WHEN length(trim(readm_group_measure_count)) > 10 THEN 'readm_group_measure_count' WHEN length(trim(count_of_facility_readm_measures)) > 10 THEN 'count_of_facility_readm_measures' WHEN length(trim(count_of_readm_measures_better)) > 10 THEN 'count_of_readm_measures_better' WHEN length(trim(count_of_readm_measures_no_different)) > 10 THEN 'count_of_readm_measures_no_different' WHEN length(trim(count_of_readm_measures_worse)) > 10 THEN 'count_of_readm_measures_worse' WHEN length(trim(readm_group_footnote)) > 1000 THEN 'readm_group_footnote' WHEN length(trim(pt_exp_group_measure_count)) > 10 THEN 'pt_exp_group_measure_count' WHEN length(trim(count_of_facility_pt_exp_measures)) > 10 THEN 'count_of_facility_pt_exp_measures' WHEN length(trim(pt_exp_group_footnote)) > 1000 THEN 'pt_exp_group_footnote' WHEN length(trim(te_group_measure_count)) > 10 THEN 'te_group_measure_count' WHEN length(trim(count_of_facility_te_measures)) > 10 THEN 'count_of_facility_te_measures' WHEN length(trim(te_group_footnote)) > 1000 THEN 'te_group_footnote' END AS offending_column,
       CAST(CASE WHEN length(trim(facility_id)) > 50 THEN 50 WHEN length(trim(facility_name)) > 500 THEN 500 WHEN length(trim(address)) > 500 THEN 500 WHEN length(trim(city_town)) > 200 THEN 200 WHEN length(trim(state)) > 10 THEN 10 WHEN length(trim(zip_code)) > 10 THEN 10 WHEN length(trim(county_parish)) > 200 THEN 200 WHEN length(trim(telephone_number)) > 50 THEN 50 WHEN length(trim(hospital_type)) > 200 THEN 200 WHEN length(trim(hospital_ownership)) > 200 THEN 200 WHEN length(trim(emergency_services)) > 10 THEN 10 WHEN length(trim(meets_criteria_for_birthing_friendly_designation)) > 10 THEN 10 WHEN length(trim(hospital_overall_rating)) > 10 THEN 10 WHEN length(trim(hospital_overall_rating_footnote)) > 1000 THEN 1000 WHEN length(trim(mort_group_measure_count)) > 10 THEN 10 WHEN length(trim(count_of_facility_mort_measures)) > 10 THEN 10 WHEN length(trim(count_of_mort_measures_better)) > 10 THEN 10 WHEN length(trim(count_of_mort_measures_no_different)) > 10 THEN 10 WHEN length(trim(count_of_mort_measures_worse)) > 10 THEN 10 WHEN length(trim(mort_group_footnote)) > 1000 THEN 1000 WHEN length(trim(safety_group_measure_count)) > 10 THEN 10 WHEN length(trim(count_of_facility_safety_measures)) > 10 THEN 10 WHEN length(trim(count_of_safety_measures_better)) > 10 THEN 10 WHEN length(trim(count_of_safety_measures_no_different)) > 10 THEN 10 WHEN length(trim(count_of_safety_measures_worse)) > 10 THEN 10 WHEN length(trim(safety_group_footnote)) > 1000 THEN 1000 WHEN length(trim(readm_group_measure_count)) > 10 THEN 10 WHEN length(trim(count_of_facility_readm_measures)) > 10 THEN 10 WHEN length(trim(count_of_readm_measures_better)) > 10 THEN 10 WHEN length(trim(count_of_readm_measures_no_different)) > 10 THEN 10 WHEN length(trim(count_of_readm_measures_worse)) > 10 THEN 10 WHEN length(trim(readm_group_footnote)) > 1000 THEN 1000 WHEN length(trim(pt_exp_group_measure_count)) > 10 THEN 10 WHEN length(trim(count_of_facility_pt_exp_measures)) > 10 THEN 10 WHEN length(trim(pt_exp_group_footnote)) > 1000 THEN 1000 WHEN length(trim(te_group_measure_count)) > 10 THEN 10 WHEN length(trim(count_of_facility_te_measures)) > 10 THEN 10 WHEN length(trim(te_group_footnote)) > 1000 THEN 1000 END AS INTEGER) AS width,
       CAST(CASE WHEN length(trim(facility_id)) > 50 THEN length(trim(facility_id)) WHEN length(trim(facility_name)) > 500 THEN length(trim(facility_name)) WHEN length(trim(address)) > 500 THEN length(trim(address)) WHEN length(trim(city_town)) > 200 THEN length(trim(city_town)) WHEN length(trim(state)) > 10 THEN length(trim(state)) WHEN length(trim(zip_code)) > 10 THEN length(trim(zip_code)) WHEN length(trim(county_parish)) > 200 THEN length(trim(county_parish)) WHEN length(trim(telephone_number)) > 50 THEN length(trim(telephone_number)) WHEN length(trim(hospital_type)) > 200 THEN length(trim(hospital_type)) WHEN length(trim(hospital_ownership)) > 200 THEN length(trim(hospital_ownership)) WHEN length(trim(emergency_services)) > 10 THEN length(trim(emergency_services)) WHEN length(trim(meets_criteria_for_birthing_friendly_designation)) > 10 THEN length(trim(meets_criteria_for_birthing_friendly_designation)) WHEN length(trim(hospital_overall_rating)) > 10 THEN length(trim(hospital_overall_rating)) WHEN length(trim(hospital_overall_rating_footnote)) > 1000 THEN length(trim(hospital_overall_rating_footnote)) WHEN length(trim(mort_group_measure_count)) > 10 THEN length(trim(mort_group_measure_count)) WHEN length(trim(count_of_facility_mort_measures)) > 10 THEN length(trim(count_of_facility_mort_measures)) WHEN length(trim(count_of_mort_measures_better)) > 10 THEN length(trim(count_of_mort_measures_better)) WHEN length(trim(count_of_mort_measures_no_different)) > 10 THEN length(trim(count_of_mort_measures_no_different)) WHEN length(trim(count_of_mort_measures_worse)) > 10 THEN length(trim(count_of_mort_measures_worse)) WHEN length(trim(mort_group_footnote)) > 1000 THEN length(trim(mort_group_footnote)) WHEN length(trim(safety_group_measure_count)) > 10 THEN length(trim(safety_group_measure_count)) WHEN length(trim(count_of_facility_safety_measures)) > 10 THEN length(trim(count_of_facility_safety_measures)) WHEN length(trim(count_of_safety_measures_better)) > 10 THEN length(trim(count_of_safety_measures_better)) WHEN length(trim(count_of_safety_measures_no_different)) > 10 THEN length(trim(count_of_safety_measures_no_different)) WHEN length(trim(count_of_safety_measures_worse)) > 10 THEN length(trim(count_of_safety_measures_worse)) WHEN length(trim(safety_group_footnote)) > 1000 THEN length(trim(safety_group_footnote)) WHEN length(trim(readm_group_measure_count)) > 10 THEN length(trim(readm_group_measure_count)) WHEN length(trim(count_of_facility_readm_measures)) > 10 THEN length(trim(count_of_facility_readm_measures)) WHEN length(trim(count_of_readm_measures_better)) > 10 THEN length(trim(count_of_readm_measures_better)) WHEN length(trim(count_of_readm_measures_no_different)) > 10 THEN length(trim(count_of_readm_measures_no_different)) WHEN length(trim(count_of_readm_measures_worse)) > 10 THEN length(trim(count_of_readm_measures_worse)) WHEN length(trim(readm_group_footnote)) > 1000 THEN length(trim(readm_group_footnote)) WHEN length(trim(pt_exp_group_measure_count)) > 10 THEN length(trim(pt_exp_group_measure_count)) WHEN length(trim(count_of_facility_pt_exp_measures)) > 10 THEN length(trim(count_of_facility_pt_exp_measures)) WHEN length(trim(pt_exp_group_footnote)) > 1000 THEN length(trim(pt_exp_group_footnote)) WHEN length(trim(te_group_measure_count)) > 10 THEN length(trim(te_group_measure_count)) WHEN length(trim(count_of_facility_te_measures)) > 10 THEN length(trim(count_of_facility_te_measures)) WHEN length(trim(te_group_footnote)) > 1000 THEN length(trim(te_group_footnote)) END AS INTEGER) AS actual_length
FROM hospital_general_info
WHERE coalesce(length(trim(facility_id)) > 50, false) OR coalesce(length(trim(facility_name)) > 500, false) OR coalesce(length(trim(address)) > 500, false) OR coalesce(length(trim(city_town)) > 200, false) OR coalesce(length(trim(state)) > 10, false) OR coalesce(length(trim(zip_code)) > 10, false) OR coalesce(length(trim(county_parish)) > 200, false) OR coalesce(length(trim(telephone_number)) > 50, false) OR coalesce(length(trim(hospital_type)) > 200, false) OR coalesce(length(trim(hospital_ownership)) > 200, false) OR coalesce(length(trim(emergency_services)) > 10, false) OR coalesce(length(trim(meets_criteria_for_birthing_friendly_designation)) > 10, false) OR coalesce(length(trim(hospital_overall_rating)) > 10, false) OR coalesce(length(trim(hospital_overall_rating_footnote)) > 1000, false) OR coalesce(length(trim(mort_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_mort_measures)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_better)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_worse)) > 10, false) OR coalesce(length(trim(mort_group_footnote)) > 1000, false) OR coalesce(length(trim(safety_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_safety_measures)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_better)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_worse)) > 10, false) OR coalesce(length(trim(safety_group_footnote)) > 1000, false) OR coalesce(length(trim(readm_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_readm_measures)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_better)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_worse)) > 10, false) OR coalesce(length(trim(readm_group_footnote)) > 1000, false) OR coalesce(length(trim(pt_exp_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_pt_exp_measures)) > 10, false) OR coalesce(length(trim(pt_exp_group_footnote)) > 1000, false) OR coalesce(length(trim(te_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_te_measures)) > 10, false) OR coalesce(length(trim(te_group_footnote)) > 1000, false)
UNION ALL
SELECT 'readmissions' AS dataset, _source_file, trim(facility_id) AS record_id,
       CASE WHEN length(trim(facility_name)) > 500 THEN 'facility_name' WHEN length(trim(facility_id)) > 50 THEN 'facility_id' WHEN length(trim(state)) > 10 THEN 'state' WHEN length(trim(measure_name)) > 200 THEN 'measure_name' WHEN length(trim(number_of_discharges)) > 50 THEN 'number_of_discharges' WHEN length(trim(footnote)) > 1000 THEN 'footnote' WHEN length(trim(excess_readmission_ratio)) > 50 THEN 'excess_readmission_ratio' WHEN length(trim(predicted_readmission_rate)) > 50 THEN 'predicted_readmission_rate' WHEN length(trim(expected_readmission_rate)) > 50 THEN 'expected_readmission_rate' WHEN length(trim(number_of_readmissions)) > 50 THEN 'number_of_readmissions' WHEN length(trim(start_date)) > 50 THEN 'start_date' WHEN length(trim(end_date)) > 50 THEN 'end_date' END AS offending_column,
       CAST(CASE WHEN length(trim(facility_name)) > 500 THEN 500 WHEN length(trim(facility_id)) > 50 THEN 50 WHEN length(trim(state)) > 10 THEN 10 WHEN length(trim(measure_name)) > 200 THEN 200 WHEN length(trim(number_of_discharges)) > 50 THEN 50 WHEN length(trim(footnote)) > 1000 THEN 1000 WHEN length(trim(excess_readmission_ratio)) > 50 THEN 50 WHEN length(trim(predicted_readmission_rate)) > 50 THEN 50 WHEN length(trim(expected_readmission_rate)) > 50 THEN 50 WHEN length(trim(number_of_readmissions)) > 50 THEN 50 WHEN length(trim(start_date)) > 50 THEN 50 WHEN length(trim(end_date)) > 50 THEN 50 END AS INTEGER) AS width,
       CAST(CASE WHEN length(trim(facility_name)) > 500 THEN length(trim(facility_name)) WHEN length(trim(facility_id)) > 50 THEN length(trim(facility_id)) WHEN length(trim(state)) > 10 THEN length(trim(state)) WHEN length(trim(measure_name)) > 200 THEN length(trim(measure_name)) WHEN length(trim(number_of_discharges)) > 50 THEN length(trim(number_of_discharges)) WHEN length(trim(footnote)) > 1000 THEN length(trim(footnote)) WHEN length(trim(excess_readmission_ratio)) > 50 THEN length(trim(excess_readmission_ratio)) WHEN length(trim(predicted_readmission_rate)) > 50 THEN length(trim(predicted_readmission_rate)) WHEN length(trim(expected_readmission_rate)) > 50 THEN length(trim(expected_readmission_rate)) WHEN length(trim(number_of_readmissions)) > 50 THEN length(trim(number_of_readmissions)) WHEN length(trim(start_date)) > 50 THEN length(trim(start_date)) WHEN length(trim(end_date)) > 50 THEN length(trim(end_date)) END AS INTEGER) AS actual_length
FROM readmissions
WHERE coalesce(length(trim(facility_name)) > 500, false) OR coalesce(length(trim(facility_id)) > 50, false) OR coalesce(length(trim(state)) > 10, false) OR coalesce(length(trim(measure_name)) > 200, false) OR coalesce(length(trim(number_of_discharges)) > 50, false) OR coalesce(length(trim(footnote)) > 1000, false) OR coalesce(length(trim(excess_readmission_ratio)) > 50, false) OR coalesce(length(trim(predicted_readmission_rate)) > 50, false) OR coalesce(length(trim(expected_readmission_rate)) > 50, false) OR coalesce(length(trim(number_of_readmissions)) > 50, false) OR coalesce(length(trim(start_date)) > 50, false) OR coalesce(length(trim(end_date)) > 50, false)
