-- Pass percentage per check category, every category listed.
WITH r AS (
    SELECT CASE WHEN check_type LIKE '%null%' THEN 'completeness'
                WHEN check_type LIKE '%unique%' THEN 'uniqueness'
                WHEN check_type LIKE '%between%' OR check_type LIKE '%in_set%' THEN 'validity'
                ELSE 'consistency' END AS category, success
    FROM validate_charge_suite
), c(category) AS (VALUES ('completeness'), ('uniqueness'), ('validity'), ('consistency'))
SELECT c.category, count(r.success) AS checks,
       CASE WHEN count(r.success) > 0 THEN 100.0 * count(*) FILTER (WHERE r.success) / count(r.success) END AS score
FROM c LEFT JOIN r ON c.category = r.category GROUP BY c.category
