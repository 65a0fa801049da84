-- The 20 diagnosis groups with the highest total covered charges.
SELECT
    d.drg_code,
    d.drg_description,
    d.drg_category_description,
    count(DISTINCT f.charge_key) AS charge_records,
    sum(f.total_discharges) AS total_discharges,
    (CAST(sum(f.avg_covered_charges) AS DOUBLE) / count(f.avg_covered_charges)) AS avg_charge,
    (CAST(sum(f.avg_medicare_payment) AS DOUBLE) / count(f.avg_medicare_payment)) AS avg_medicare_payment,
    avg(f.markup_ratio) AS avg_markup_ratio,
    sum(f.total_covered_charges) AS total_charges,
    sum(f.total_medicare_payments) AS total_medicare_payments
FROM fct_inpatient_charges f
JOIN dim_drg_codes d ON f.drg_key = d.drg_key
GROUP BY d.drg_code, d.drg_description, d.drg_category_description
ORDER BY total_charges DESC NULLS FIRST, d.drg_code, d.drg_description
LIMIT 20
