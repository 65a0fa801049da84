-- Mean and median covered charge within bounds, and the orphan flag stored as boolean.
SELECT 'mean_covered_charges_between' AS check_name, 'avg_covered_charges' AS column_name,
       avg(CAST(avg_covered_charges AS DOUBLE)) AS observed,
       coalesce(avg(CAST(avg_covered_charges AS DOUBLE)) BETWEEN 0 AND 9999999, false) AS success
FROM fct_inpatient_charges
UNION ALL
SELECT 'median_covered_charges_between', 'avg_covered_charges',
       quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.5),
       coalesce(quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.5) BETWEEN 0 AND 9999999, false)
FROM fct_inpatient_charges
UNION ALL
SELECT 'orphan_flag_type', 'has_orphaned_hospital', NULL,
       (SELECT typeof(has_orphaned_hospital) = 'BOOLEAN' FROM fct_inpatient_charges LIMIT 1)
