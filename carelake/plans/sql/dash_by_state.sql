-- Charges by state for matched hospitals.
SELECT g.state_abbreviation,
       count(DISTINCT f.hospital_key) AS hospital_count,
       sum(f.total_discharges) AS total_discharges,
       sum(f.total_covered_charges) AS total_charges,
       (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge_per_discharge,
       avg(f.markup_ratio) AS avg_markup_ratio
FROM fct_inpatient_charges f JOIN dim_geography g ON f.geography_key = g.geography_key
WHERE f.hospital_key IS NOT NULL
GROUP BY g.state_abbreviation
ORDER BY total_charges DESC
