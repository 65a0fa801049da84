-- Top 50 hospital groups by total covered charges.
SELECT h.facility_name, h.state, h.hospital_ownership, h.hospital_overall_rating,
       count(DISTINCT f.charge_key) AS charge_records,
       sum(f.total_discharges) AS total_discharges,
       sum(f.total_covered_charges) AS total_charges,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge_per_discharge,
       avg(f.markup_ratio) AS avg_markup_ratio,
       count(*) FILTER (WHERE f.has_orphaned_hospital) AS orphaned_records
FROM fct_inpatient_charges f
LEFT JOIN (SELECT * FROM dim_hospitals WHERE is_current) h ON f.hospital_key = h.hospital_key
WHERE f.hospital_key IS NOT NULL
GROUP BY h.facility_name, h.state, h.hospital_ownership, h.hospital_overall_rating
ORDER BY total_charges DESC NULLS FIRST, h.facility_name, h.state, h.hospital_ownership, h.hospital_overall_rating
LIMIT 50
