-- Per rating with each charge row and each readmission row counted once.
WITH h AS (
    SELECT DISTINCT hospital_key, hospital_overall_rating FROM dim_hospitals
    WHERE is_current AND hospital_key IN (SELECT hospital_key FROM fct_inpatient_charges)
), c AS (
    SELECT h.hospital_overall_rating, (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge,
           avg(f.markup_ratio) AS avg_markup_ratio
    FROM h JOIN fct_inpatient_charges f ON h.hospital_key = f.hospital_key GROUP BY h.hospital_overall_rating
), r AS (
    SELECT h.hospital_overall_rating, (CAST(sum(x.excess_readmission_ratio) AS DOUBLE) / count(x.excess_readmission_ratio)) AS avg_ratio
    FROM h JOIN fct_readmissions x ON h.hospital_key = x.hospital_key GROUP BY h.hospital_overall_rating
), n AS (
    SELECT hospital_overall_rating, count(DISTINCT hospital_key) AS hospital_count FROM h
    GROUP BY hospital_overall_rating
)
SELECT n.hospital_overall_rating, n.hospital_count, c.avg_charge, c.avg_markup_ratio,
       r.avg_ratio AS avg_excess_readmission_ratio
FROM n
LEFT JOIN c ON n.hospital_overall_rating IS NOT DISTINCT FROM c.hospital_overall_rating
LEFT JOIN r ON n.hospital_overall_rating IS NOT DISTINCT FROM r.hospital_overall_rating
ORDER BY n.hospital_overall_rating DESC NULLS FIRST
