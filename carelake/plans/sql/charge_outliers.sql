-- Charges more than three interquartile ranges from the quartiles of their DRG, on a logarithmic scale.
WITH charges AS (
    SELECT DISTINCT hospital_id, drg_code, total_discharges, avg_covered_charges
    FROM stg_ipps_charges
    WHERE total_discharges > 0 AND avg_covered_charges > 0
),
quartiles AS (
    SELECT drg_code, count(*) AS group_records,
           quantile_cont(ln(CAST(avg_covered_charges AS DOUBLE)), 0.25) AS q1,
           quantile_cont(ln(CAST(avg_covered_charges AS DOUBLE)), 0.5) AS q2,
           quantile_cont(ln(CAST(avg_covered_charges AS DOUBLE)), 0.75) AS q3
    FROM charges
    GROUP BY drg_code
),
placed AS (
    SELECT *, CASE
        WHEN ln(CAST(avg_covered_charges AS DOUBLE)) - q3 > 3 * (q3 - q1) + 1e-9 THEN 'high'
        WHEN q1 - ln(CAST(avg_covered_charges AS DOUBLE)) > 3 * (q3 - q1) + 1e-9 THEN 'low'
    END AS direction
    FROM charges JOIN quartiles USING (drg_code)
)
SELECT hospital_id, drg_code, total_discharges, avg_covered_charges, direction, group_records,
       exp(q2) AS typical_charge, CAST(avg_covered_charges AS DOUBLE) / exp(q2) AS times_typical
FROM placed
WHERE direction IS NOT NULL
