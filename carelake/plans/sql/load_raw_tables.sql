-- Files, records read, loaded and rejected per landed dataset.
SELECT 'ipps_charges' AS dataset, count(DISTINCT _source_file) AS files, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (coalesce(length(trim(rndrng_prvdr_ccn)) > 50, false) OR coalesce(length(trim(rndrng_prvdr_org_name)) > 500, false) OR coalesce(length(trim(rndrng_prvdr_city)) > 200, false) OR coalesce(length(trim(rndrng_prvdr_st)) > 500, false) OR coalesce(length(trim(rndrng_prvdr_state_fips)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_zip5)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_state_abrvtn)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_ruca)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_ruca_desc)) > 200, false) OR coalesce(length(trim(drg_cd)) > 10, false) OR coalesce(length(trim(drg_desc)) > 500, false) OR coalesce(length(trim(tot_dschrgs)) > 50, false) OR coalesce(length(trim(avg_submtd_cvrd_chrg)) > 50, false) OR coalesce(length(trim(avg_tot_pymt_amt)) > 50, false) OR coalesce(length(trim(avg_mdcr_pymt_amt)) > 50, false))) AS rows_loaded,
       count(*) FILTER (WHERE coalesce(length(trim(rndrng_prvdr_ccn)) > 50, false) OR coalesce(length(trim(rndrng_prvdr_org_name)) > 500, false) OR coalesce(length(trim(rndrng_prvdr_city)) > 200, false) OR coalesce(length(trim(rndrng_prvdr_st)) > 500, false) OR coalesce(length(trim(rndrng_prvdr_state_fips)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_zip5)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_state_abrvtn)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_ruca)) > 10, false) OR coalesce(length(trim(rndrng_prvdr_ruca_desc)) > 200, false) OR coalesce(length(trim(drg_cd)) > 10, false) OR coalesce(length(trim(drg_desc)) > 500, false) OR coalesce(length(trim(tot_dschrgs)) > 50, false) OR coalesce(length(trim(avg_submtd_cvrd_chrg)) > 50, false) OR coalesce(length(trim(avg_tot_pymt_amt)) > 50, false) OR coalesce(length(trim(avg_mdcr_pymt_amt)) > 50, false)) AS rows_rejected
FROM ipps_charges
UNION ALL
SELECT 'hospital_general_info' AS dataset, count(DISTINCT _source_file) AS files, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (coalesce(length(trim(facility_id)) > 50, false) OR coalesce(length(trim(facility_name)) > 500, false) OR coalesce(length(trim(address)) > 500, false) OR coalesce(length(trim(city_town)) > 200, false) OR coalesce(length(trim(state)) > 10, false) OR coalesce(length(trim(zip_code)) > 10, false) OR coalesce(length(trim(county_parish)) > 200, false) OR coalesce(length(trim(telephone_number)) > 50, false) OR coalesce(length(trim(hospital_type)) > 200, false) OR coalesce(length(trim(hospital_ownership)) > 200, false) OR coalesce(length(trim(emergency_services)) > 10, false) OR coalesce(length(trim(meets_criteria_for_birthing_friendly_designation)) > 10, false) OR coalesce(length(trim(hospital_overall_rating)) > 10, false) OR coalesce(length(trim(hospital_overall_rating_footnote)) > 1000, false) OR coalesce(length(trim(mort_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_mort_measures)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_better)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_worse)) > 10, false) OR coalesce(length(trim(mort_group_footnote)) > 1000, false) OR coalesce(length(trim(safety_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_safety_measures)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_better)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_worse)) > 10, false) OR coalesce(length(trim(safety_group_footnote)) > 1000, false) OR coalesce(length(trim(readm_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_readm_measures)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_better)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_worse)) > 10, false) OR coalesce(length(trim(readm_group_footnote)) > 1000, false) OR coalesce(length(trim(pt_exp_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_pt_exp_measures)) > 10, false) OR coalesce(length(trim(pt_exp_group_footnote)) > 1000, false) OR coalesce(length(trim(te_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_te_measures)) > 10, false) OR coalesce(length(trim(te_group_footnote)) > 1000, false))) AS rows_loaded,
       count(*) FILTER (WHERE coalesce(length(trim(facility_id)) > 50, false) OR coalesce(length(trim(facility_name)) > 500, false) OR coalesce(length(trim(address)) > 500, false) OR coalesce(length(trim(city_town)) > 200, false) OR coalesce(length(trim(state)) > 10, false) OR coalesce(length(trim(zip_code)) > 10, false) OR coalesce(length(trim(county_parish)) > 200, false) OR coalesce(length(trim(telephone_number)) > 50, false) OR coalesce(length(trim(hospital_type)) > 200, false) OR coalesce(length(trim(hospital_ownership)) > 200, false) OR coalesce(length(trim(emergency_services)) > 10, false) OR coalesce(length(trim(meets_criteria_for_birthing_friendly_designation)) > 10, false) OR coalesce(length(trim(hospital_overall_rating)) > 10, false) OR coalesce(length(trim(hospital_overall_rating_footnote)) > 1000, false) OR coalesce(length(trim(mort_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_mort_measures)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_better)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_mort_measures_worse)) > 10, false) OR coalesce(length(trim(mort_group_footnote)) > 1000, false) OR coalesce(length(trim(safety_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_safety_measures)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_better)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_safety_measures_worse)) > 10, false) OR coalesce(length(trim(safety_group_footnote)) > 1000, false) OR coalesce(length(trim(readm_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_readm_measures)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_better)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_no_different)) > 10, false) OR coalesce(length(trim(count_of_readm_measures_worse)) > 10, false) OR coalesce(length(trim(readm_group_footnote)) > 1000, false) OR coalesce(length(trim(pt_exp_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_pt_exp_measures)) > 10, false) OR coalesce(length(trim(pt_exp_group_footnote)) > 1000, false) OR coalesce(length(trim(te_group_measure_count)) > 10, false) OR coalesce(length(trim(count_of_facility_te_measures)) > 10, false) OR coalesce(length(trim(te_group_footnote)) > 1000, false)) AS rows_rejected
FROM hospital_general_info
UNION ALL
SELECT 'readmissions' AS dataset, count(DISTINCT _source_file) AS files, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (coalesce(length(trim(facility_name)) > 500, false) OR coalesce(length(trim(facility_id)) > 50, false) OR coalesce(length(trim(state)) > 10, false) OR coalesce(length(trim(measure_name)) > 200, false) OR coalesce(length(trim(number_of_discharges)) > 50, false) OR coalesce(length(trim(footnote)) > 1000, false) OR coalesce(length(trim(excess_readmission_ratio)) > 50, false) OR coalesce(length(trim(predicted_readmission_rate)) > 50, false) OR coalesce(length(trim(expected_readmission_rate)) > 50, false) OR coalesce(length(trim(number_of_readmissions)) > 50, false) OR coalesce(length(trim(start_date)) > 50, false) OR coalesce(length(trim(end_date)) > 50, false))) AS rows_loaded,
       count(*) FILTER (WHERE coalesce(length(trim(facility_name)) > 500, false) OR coalesce(length(trim(facility_id)) > 50, false) OR coalesce(length(trim(state)) > 10, false) OR coalesce(length(trim(measure_name)) > 200, false) OR coalesce(length(trim(number_of_discharges)) > 50, false) OR coalesce(length(trim(footnote)) > 1000, false) OR coalesce(length(trim(excess_readmission_ratio)) > 50, false) OR coalesce(length(trim(predicted_readmission_rate)) > 50, false) OR coalesce(length(trim(expected_readmission_rate)) > 50, false) OR coalesce(length(trim(number_of_readmissions)) > 50, false) OR coalesce(length(trim(start_date)) > 50, false) OR coalesce(length(trim(end_date)) > 50, false)) AS rows_rejected
FROM readmissions
