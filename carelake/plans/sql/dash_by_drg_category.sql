-- Charges by DRG category, orphan hospitals included.
SELECT d.drg_category_description,
       count(DISTINCT f.drg_code) AS drg_count,
       sum(f.total_discharges) AS total_discharges,
       sum(f.total_covered_charges) AS total_charges,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge,
       avg(f.markup_ratio) AS avg_markup_ratio
FROM fct_inpatient_charges f JOIN dim_drg_codes d ON f.drg_key = d.drg_key
GROUP BY d.drg_category_description
ORDER BY total_charges DESC
