-- Distinct DRG code and description pairs with a key on the code and a category.
SELECT
    md5(coalesce(drg_code, '_dbt_utils_surrogate_key_null_')) AS drg_key,
    drg_code,
    drg_description,
    substr(drg_code, 1, 1) AS drg_category_code,
    CASE
        WHEN try_cast(substr(drg_code, 1, 2) AS INTEGER) BETWEEN 1 AND 9 THEN 'Pre-Major Diagnostic Categories'
        WHEN try_cast(substr(drg_code, 1, 2) AS INTEGER) BETWEEN 10 AND 39 THEN 'Nervous System'
        WHEN try_cast(substr(drg_code, 1, 2) AS INTEGER) BETWEEN 40 AND 57 THEN 'Eye'
        WHEN try_cast(substr(drg_code, 1, 2) AS INTEGER) BETWEEN 58 AND 99 THEN 'Ear, Nose, Mouth & Throat'
        ELSE 'Other'
    END AS drg_category_description
FROM (SELECT DISTINCT drg_code, drg_description FROM stg_ipps_charges)
