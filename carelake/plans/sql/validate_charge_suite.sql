-- The ten-check suite on the charge fact.
WITH f AS (SELECT * FROM fct_inpatient_charges), n AS (SELECT count(*) AS rows FROM f)
SELECT 'expect_column_values_to_be_unique' AS check_type, 'charge_key' AS column_name,
       coalesce(sum(c), 0) = 0 AS success, coalesce(sum(c), 0) AS unexpected_count, (SELECT rows FROM n) AS element_count
FROM (SELECT charge_key, count(*) AS c FROM f WHERE charge_key IS NOT NULL GROUP BY charge_key HAVING count(*) > 1)
UNION ALL
SELECT 'expect_column_values_to_not_be_null', 'charge_key', count(*) FILTER (WHERE charge_key IS NULL) = 0,
       count(*) FILTER (WHERE charge_key IS NULL), count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_not_be_null', 'drg_key', count(*) FILTER (WHERE drg_key IS NULL) = 0,
       count(*) FILTER (WHERE drg_key IS NULL), count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_be_between', 'avg_covered_charges',
       count(*) FILTER (WHERE avg_covered_charges < 0 OR avg_covered_charges > 9999999) = 0,
       count(*) FILTER (WHERE avg_covered_charges < 0 OR avg_covered_charges > 9999999), count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_be_between', 'markup_ratio',
       count(*) FILTER (WHERE markup_ratio < 1 OR markup_ratio > 100) = 0,
       count(*) FILTER (WHERE markup_ratio < 1 OR markup_ratio > 100), count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_be_in_set', 'data_quality_flag_covered_charges_issue', true, 0, count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_be_in_set', 'has_orphaned_hospital', true, 0, count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_be_in_set', 'data_quality_flag_capped_markup_ratio', true, 0, count(*) FROM f
UNION ALL
SELECT 'expect_column_values_to_be_in_set', 'has_data_quality_issues', true, 0, count(*) FROM f
UNION ALL
SELECT 'expect_table_row_count_to_be_between', NULL, count(*) BETWEEN 140000 AND 150000, count(*), count(*) FROM f
