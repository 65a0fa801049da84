-- Scorecard of the charge suite: pass percentage, level and advice, stamped with the hospital landing time.
WITH c AS (
    SELECT count(*) AS total_checks, count(*) FILTER (WHERE success) AS passed_checks,
           count(*) FILTER (WHERE NOT success) AS failed_checks
    FROM validate_charge_suite
), s AS (
    SELECT *, CASE WHEN total_checks > 0 THEN round(100.0 * passed_checks / total_checks, 2) ELSE 0.0 END AS score
    FROM c
)
SELECT 'marts_charges_suite' AS suite_name, total_checks, passed_checks, failed_checks,
       CAST(score AS DOUBLE) AS quality_score,
       CASE WHEN score >= 95 THEN 'EXCELLENT' WHEN score >= 90 THEN 'GOOD' WHEN score >= 80 THEN 'ACCEPTABLE'
            ELSE 'NEEDS IMPROVEMENT' END AS quality_level,
       CASE WHEN score >= 95 THEN 'OK' WHEN score >= 90 THEN 'WARN' ELSE 'ERROR' END AS advice,
       (SELECT CAST(max(_loaded_at) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM hospital_general_info) AS generated_at
FROM s
