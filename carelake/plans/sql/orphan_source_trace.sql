-- Orphan hospital ids traced back to the staged hospital file.
WITH o AS (
    SELECT hospital_id, count(DISTINCT charge_key) AS charge_records FROM fct_inpatient_charges
    WHERE hospital_key IS NULL GROUP BY hospital_id
), s AS (SELECT DISTINCT facility_id, facility_name, state FROM stg_hospitals)
SELECT o.hospital_id,
       CASE WHEN s.facility_id IS NOT NULL THEN 'EXISTS in stg_hospitals'
            ELSE 'MISSING from stg_hospitals (not in source data)' END AS source_status,
       s.facility_name, s.state, o.charge_records
FROM o LEFT JOIN s ON o.hospital_id = s.facility_id
ORDER BY o.charge_records DESC, o.hospital_id, s.facility_name NULLS LAST, s.state NULLS LAST
LIMIT 30
