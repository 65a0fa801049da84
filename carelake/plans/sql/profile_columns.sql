-- Profile of five charge-fact columns: completeness, uniqueness, numeric summary, most frequent value.
WITH v AS (
    SELECT 'avg_covered_charges' AS column_name, CAST(avg_covered_charges AS VARCHAR) AS t,
           CAST(avg_covered_charges AS DOUBLE) AS x FROM fct_inpatient_charges
    UNION ALL SELECT 'markup_ratio', CAST(markup_ratio AS VARCHAR), markup_ratio FROM fct_inpatient_charges
    UNION ALL SELECT 'total_discharges', CAST(total_discharges AS VARCHAR), CAST(total_discharges AS DOUBLE)
    FROM fct_inpatient_charges
    UNION ALL SELECT 'drg_code', drg_code, NULL FROM fct_inpatient_charges
    UNION ALL SELECT 'has_orphaned_hospital', CAST(has_orphaned_hospital AS VARCHAR), NULL FROM fct_inpatient_charges
), freq AS (
    SELECT column_name, t, count(*) AS n FROM v WHERE t IS NOT NULL GROUP BY column_name, t
), top AS (
    SELECT column_name, t AS top_value, n AS top_count,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, t) AS rn
    FROM freq
), s AS (
    SELECT column_name, count(*) AS row_count, count(t) AS non_null, count(DISTINCT t) AS distinct_values,
           avg(x) AS mean, quantile_cont(x, 0.5) AS median, min(x) AS min_value, max(x) AS max_value
    FROM v GROUP BY column_name
)
SELECT s.column_name, s.row_count, s.non_null,
       CAST(s.non_null AS DOUBLE) / s.row_count AS completeness,
       s.distinct_values,
       CASE WHEN s.non_null > 0 THEN CAST(s.distinct_values AS DOUBLE) / s.non_null END AS uniqueness,
       s.mean, s.median, s.min_value, s.max_value, top.top_value, top.top_count
FROM s LEFT JOIN top ON s.column_name = top.column_name AND top.rn = 1
ORDER BY s.column_name
