-- Charges by ownership class.
SELECT h.hospital_ownership,
       count(DISTINCT f.hospital_key) AS hospital_count,
       sum(f.total_discharges) AS total_discharges,
       sum(f.total_covered_charges) AS total_charges,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge_per_discharge,
       avg(f.markup_ratio) AS avg_markup_ratio,
       (CAST(sum(h.hospital_overall_rating) AS DOUBLE) / count(h.hospital_overall_rating)) AS avg_rating
FROM fct_inpatient_charges f
JOIN (SELECT * FROM dim_hospitals WHERE is_current) h ON f.hospital_key = h.hospital_key
GROUP BY h.hospital_ownership
ORDER BY total_charges DESC
