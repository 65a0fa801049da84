-- Exact percentiles of the repaired mean covered charge per DRG code.
SELECT drg_code, count(*) AS row_count,
       quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.10) AS p10,
       quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.50) AS p50,
       quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.90) AS p90
FROM fct_inpatient_charges WHERE avg_covered_charges IS NOT NULL
GROUP BY drg_code
