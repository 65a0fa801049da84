-- Orphan hospital ids with the most charge rows and whether the dimension has them.
SELECT f.hospital_id,
       CASE WHEN count(h.facility_id) > 0 THEN 'EXISTS in dim_hospitals' ELSE 'MISSING from dim_hospitals' END
           AS status,
       count(*) AS charge_record_count
FROM fct_inpatient_charges f
LEFT JOIN (SELECT facility_id FROM dim_hospitals WHERE is_current) h ON f.hospital_id = h.facility_id
WHERE f.hospital_key IS NULL
GROUP BY f.hospital_id
ORDER BY charge_record_count DESC, f.hospital_id
LIMIT 20
