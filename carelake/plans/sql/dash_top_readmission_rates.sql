-- Top 50 hospital groups by observed readmission percentage.
SELECT h.facility_name, h.state, h.hospital_overall_rating,
       sum(r.number_of_discharges) AS total_discharges,
       sum(r.number_of_readmissions) AS total_readmissions,
       (CAST(sum(r.excess_readmission_ratio) AS DOUBLE) / count(r.excess_readmission_ratio)) AS avg_excess_readmission_ratio,
       100.0 * CAST(sum(r.number_of_readmissions) AS DOUBLE) / CAST(sum(r.number_of_discharges) AS DOUBLE)
           AS readmission_rate
FROM fct_readmissions r JOIN (SELECT * FROM dim_hospitals WHERE is_current) h ON r.hospital_key = h.hospital_key
GROUP BY h.facility_name, h.state, h.hospital_overall_rating
HAVING sum(r.number_of_discharges) > 0
ORDER BY readmission_rate DESC NULLS FIRST, h.facility_name, h.state, h.hospital_overall_rating
LIMIT 50
