-- One record per landed file with measured rows and bytes and the dataset's expectations.
WITH files AS (
    SELECT 'ipps_charges' AS dataset, _source_file AS source_file, max(_loaded_at) AS loaded_at, count(*) AS actual_rows,
           sum(strlen(concat(*COLUMNS(* EXCLUDE (_source_file, _loaded_at))))) AS data_bytes
    FROM ipps_charges GROUP BY _source_file
    UNION ALL
    SELECT 'hospital_general_info', _source_file, max(_loaded_at), count(*),
           sum(strlen(concat(*COLUMNS(* EXCLUDE (_source_file, _loaded_at)))))
    FROM hospital_general_info GROUP BY _source_file
    UNION ALL
    SELECT 'readmissions', _source_file, max(_loaded_at), count(*),
           sum(strlen(concat(*COLUMNS(* EXCLUDE (_source_file, _loaded_at)))))
    FROM readmissions GROUP BY _source_file
), expected(dataset, expected_rows, expected_size_mb) AS (
    VALUES ('ipps_charges', 146427, 40), ('hospital_general_info', 5421, 1), ('readmissions', 18510, 2)
)
SELECT dataset, source_file, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at,
       coalesce(actual_rows, 0) AS actual_rows, CAST(expected_rows AS BIGINT) AS expected_rows,
       if(actual_rows IS NULL, 'missing', 'loaded') AS status, coalesce(actual_rows, 0) = expected_rows AS count_matches,
       CAST(coalesce(data_bytes, 0) AS BIGINT) AS data_bytes, CAST(expected_size_mb AS BIGINT) AS expected_size_mb
FROM expected LEFT JOIN files USING (dataset)
