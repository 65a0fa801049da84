-- Loaded row count of each raw table.
SELECT 'ipps_charges' AS table_name, count(*) AS row_count FROM loaded_ipps_charges
UNION ALL SELECT 'hospital_general_info', count(*) FROM loaded_hospital_general_info
UNION ALL SELECT 'readmissions', count(*) FROM loaded_readmissions
