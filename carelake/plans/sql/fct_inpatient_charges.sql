-- Charge fact: dimension keys, repaired and capped amounts, ratios and quality flags.
WITH s AS (
    SELECT * FROM stg_ipps_charges WHERE total_discharges > 0 AND avg_covered_charges > 0
), j AS (
    SELECT
        s.*,
        h.hospital_key,
        d.drg_key,
        g.geography_key,
        CASE WHEN s.avg_covered_charges IS NULL OR s.avg_medicare_payment IS NULL THEN NULL
             ELSE greatest(s.avg_covered_charges, s.avg_medicare_payment) END AS fixed
    FROM s
    LEFT JOIN (SELECT hospital_key, facility_id FROM dim_hospitals WHERE is_current) h ON s.hospital_id = h.facility_id
    LEFT JOIN (SELECT drg_key, drg_code FROM dim_drg_codes) d ON s.drg_code = d.drg_code
    LEFT JOIN (SELECT geography_key, state_abbreviation, city, zip_code FROM dim_geography) g
        ON s.state_abbreviation = g.state_abbreviation AND s.city = g.city AND s.zip_code = g.zip_code
), m AS (
    SELECT
        *,
        CASE WHEN fixed IS NULL THEN NULL ELSE least(fixed, CAST(9999999.00 AS DECIMAL(18, 2))) END AS capped,
        CASE WHEN avg_medicare_payment > 0 THEN CAST(fixed AS DOUBLE) / CAST(avg_medicare_payment AS DOUBLE) END
            AS markup_orig
    FROM j
)
SELECT
    md5(coalesce(hospital_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(drg_code, '_dbt_utils_surrogate_key_null_')) AS charge_key,
    hospital_key,
    drg_key,
    geography_key,
    hospital_id,
    drg_code,
    total_discharges,
    avg_total_payment,
    avg_medicare_payment,
    avg_covered_charges AS avg_covered_charges_original,
    CAST(fixed AS DECIMAL(18, 2)) AS avg_covered_charges_fixed,
    CAST(capped AS DECIMAL(18, 2)) AS avg_covered_charges,
    coalesce(avg_covered_charges < avg_medicare_payment, false) AS data_quality_flag_covered_charges_issue,
    coalesce(avg_covered_charges > 9999999.00, false) AS data_quality_flag_capped_charges,
    hospital_key IS NULL AS has_orphaned_hospital,
    CAST(capped * total_discharges AS DECIMAL(38, 2)) AS total_covered_charges,
    CAST(avg_total_payment * total_discharges AS DECIMAL(38, 2)) AS total_payments,
    CAST(avg_medicare_payment * total_discharges AS DECIMAL(38, 2)) AS total_medicare_payments,
    markup_orig AS markup_ratio_original,
    CASE WHEN markup_orig IS NULL THEN NULL ELSE least(markup_orig, 100.0) END AS markup_ratio,
    coalesce(avg_medicare_payment > 0 AND markup_orig > 100, false) AS data_quality_flag_capped_markup_ratio,
    CASE WHEN avg_total_payment > 0 THEN CAST(avg_medicare_payment AS DOUBLE) / CAST(avg_total_payment AS DOUBLE) END
        AS medicare_payment_ratio,
    CAST(avg_total_payment AS DOUBLE) / CAST(total_discharges AS DOUBLE) AS revenue_per_discharge,
    coalesce(avg_covered_charges < avg_medicare_payment, false)
        OR coalesce(avg_covered_charges > 9999999.00, false)
        OR coalesce(avg_medicare_payment > 0 AND markup_orig > 100, false)
        OR hospital_key IS NULL AS has_data_quality_issues
FROM m
