-- Loaded ipps_charges records: over-wide records removed, fields trimmed, NULL tokens as NULL.
SELECT
    CASE WHEN trim(rndrng_prvdr_ccn) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_ccn) END AS rndrng_prvdr_ccn,
    CASE WHEN trim(rndrng_prvdr_org_name) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_org_name) END AS rndrng_prvdr_org_name,
    CASE WHEN trim(rndrng_prvdr_city) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_city) END AS rndrng_prvdr_city,
    CASE WHEN trim(rndrng_prvdr_st) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_st) END AS rndrng_prvdr_st,
    CASE WHEN trim(rndrng_prvdr_state_fips) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_state_fips) END AS rndrng_prvdr_state_fips,
    CASE WHEN trim(rndrng_prvdr_zip5) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_zip5) END AS rndrng_prvdr_zip5,
    CASE WHEN trim(rndrng_prvdr_state_abrvtn) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_state_abrvtn) END AS rndrng_prvdr_state_abrvtn,
    CASE WHEN trim(rndrng_prvdr_ruca) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_ruca) END AS rndrng_prvdr_ruca,
    CASE WHEN trim(rndrng_prvdr_ruca_desc) IN ('NULL', 'null', '') THEN NULL ELSE trim(rndrng_prvdr_ruca_desc) END AS rndrng_prvdr_ruca_desc,
    CASE WHEN trim(drg_cd) IN ('NULL', 'null', '') THEN NULL ELSE trim(drg_cd) END AS drg_cd,
    CASE WHEN trim(drg_desc) IN ('NULL', 'null', '') THEN NULL ELSE trim(drg_desc) END AS drg_desc,
    CASE WHEN trim(tot_dschrgs) IN ('NULL', 'null', '') THEN NULL ELSE trim(tot_dschrgs) END AS tot_dschrgs,
    CASE WHEN trim(avg_submtd_cvrd_chrg) IN ('NULL', 'null', '') THEN NULL ELSE trim(avg_submtd_cvrd_chrg) END AS avg_submtd_cvrd_chrg,
    CASE WHEN trim(avg_tot_pymt_amt) IN ('NULL', 'null', '') THEN NULL ELSE trim(avg_tot_pymt_amt) END AS avg_tot_pymt_amt,
    CASE WHEN trim(avg_mdcr_pymt_amt) IN ('NULL', 'null', '') THEN NULL ELSE trim(avg_mdcr_pymt_amt) END AS avg_mdcr_pymt_amt,
    _source_file,
    _loaded_at
FROM ipps_charges
WHERE NOT (
        false
        OR coalesce(length(trim(rndrng_prvdr_ccn)) > 50, false)
        OR coalesce(length(trim(rndrng_prvdr_org_name)) > 500, false)
        OR coalesce(length(trim(rndrng_prvdr_city)) > 200, false)
        OR coalesce(length(trim(rndrng_prvdr_st)) > 500, false)
        OR coalesce(length(trim(rndrng_prvdr_state_fips)) > 10, false)
        OR coalesce(length(trim(rndrng_prvdr_zip5)) > 10, false)
        OR coalesce(length(trim(rndrng_prvdr_state_abrvtn)) > 10, false)
        OR coalesce(length(trim(rndrng_prvdr_ruca)) > 10, false)
        OR coalesce(length(trim(rndrng_prvdr_ruca_desc)) > 200, false)
        OR coalesce(length(trim(drg_cd)) > 10, false)
        OR coalesce(length(trim(drg_desc)) > 500, false)
        OR coalesce(length(trim(tot_dschrgs)) > 50, false)
        OR coalesce(length(trim(avg_submtd_cvrd_chrg)) > 50, false)
        OR coalesce(length(trim(avg_tot_pymt_amt)) > 50, false)
        OR coalesce(length(trim(avg_mdcr_pymt_amt)) > 50, false)
)
