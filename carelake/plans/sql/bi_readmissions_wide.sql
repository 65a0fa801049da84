-- Flat extract of readmission rows with hospital and stand-in place attributes.
SELECT r.readmission_key, r.hospital_key, r.geography_key, r.start_date_key, r.end_date_key, r.measure_name,
       r.measure_category, r.number_of_discharges, r.number_of_readmissions, r.excess_readmission_ratio,
       r.predicted_readmission_rate, r.expected_readmission_rate, r.observed_readmission_rate,
       r.performance_category, r.start_date, r.end_date, r.footnote,
       h.facility_id, h.facility_name, h.address, h.city, h.state AS hospital_state, h.zip_code, h.county,
       h.hospital_type, h.hospital_ownership, h.emergency_services, h.birthing_friendly, h.hospital_overall_rating,
       h.rating_footnote, h.mort_measures_better, h.mort_measures_no_different, h.mort_measures_worse,
       h.safety_measures_better, h.safety_measures_no_different, h.safety_measures_worse,
       h.readm_measures_better, h.readm_measures_no_different, h.readm_measures_worse,
       g.state_abbreviation, g.county AS geography_county, g.city AS geography_city,
       g.urban_rural_classification, g.census_region, g.census_division,
       CASE WHEN r.excess_readmission_ratio < 0.9 THEN 'Excellent'
            WHEN r.excess_readmission_ratio < 1.0 THEN 'Good'
            WHEN r.excess_readmission_ratio < 1.1 THEN 'Average'
            ELSE 'Needs Improvement' END AS performance_tier,
       coalesce(r.excess_readmission_ratio < 1, false) AS is_better_than_expected,
       coalesce(r.number_of_discharges >= 25, false) AS has_sufficient_volume
FROM fct_readmissions r
JOIN (SELECT * FROM dim_hospitals WHERE is_current) h ON r.hospital_key = h.hospital_key
JOIN dim_geography g ON r.geography_key = g.geography_key
