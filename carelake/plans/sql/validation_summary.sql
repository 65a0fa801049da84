-- Passed, failed and warned counts of the charge suite (every check has severity error).
SELECT count(*) AS total, count(*) FILTER (WHERE success) AS passed, count(*) FILTER (WHERE NOT success) AS failed,
       CAST(0 AS BIGINT) AS warned
FROM validate_charge_suite
