-- Per rating over the literal hospital x charge x readmission combinations.
SELECT h.hospital_overall_rating,
       count(DISTINCT h.hospital_key) AS hospital_count,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge,
       avg(f.markup_ratio) AS avg_markup_ratio,
       (CAST(sum(r.excess_readmission_ratio) AS DOUBLE) / count(r.excess_readmission_ratio)) AS avg_excess_readmission_ratio
FROM (SELECT * FROM dim_hospitals WHERE is_current) h
JOIN fct_inpatient_charges f ON h.hospital_key = f.hospital_key
LEFT JOIN fct_readmissions r ON h.hospital_key = r.hospital_key
GROUP BY h.hospital_overall_rating
ORDER BY h.hospital_overall_rating DESC NULLS FIRST
