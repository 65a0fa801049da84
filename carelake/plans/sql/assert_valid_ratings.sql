-- Dimension rows whose rating is outside 1 to 5.
SELECT hospital_key, facility_id, hospital_overall_rating FROM dim_hospitals
WHERE hospital_overall_rating IS NOT NULL AND (hospital_overall_rating < 1 OR hospital_overall_rating > 5)
