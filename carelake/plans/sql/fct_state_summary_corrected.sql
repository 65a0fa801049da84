-- Per-state summary where each hospital summary row counts once.
WITH m AS (
    SELECT s.*, h.state AS state_abbreviation
    FROM fct_hospital_summary s
    JOIN (SELECT DISTINCT hospital_key, state FROM dim_hospitals WHERE is_current) h
        ON s.hospital_key = h.hospital_key
    WHERE h.state IN (SELECT state_abbreviation FROM dim_geography)
), labels AS (
    SELECT state_abbreviation, max(census_region) AS census_region, max(census_division) AS census_division
    FROM dim_geography GROUP BY state_abbreviation
)
SELECT
    md5(m.state_abbreviation) AS state_summary_key,
    m.state_abbreviation,
    max(l.census_region) AS census_region,
    max(l.census_division) AS census_division,
    count(DISTINCT hospital_key) AS hospital_count,
    sum(total_discharges) AS state_total_discharges,
    sum(total_covered_charges) AS state_total_covered_charges,
    sum(total_payments) AS state_total_payments,
    sum(total_medicare_payments) AS state_total_medicare_payments,
    avg(avg_covered_charges) AS state_avg_covered_charges,
    avg(avg_total_payment) AS state_avg_total_payment,
    avg(avg_markup_ratio) AS state_avg_markup_ratio,
    quantile_cont(avg_covered_charges, 0.5) AS state_median_charge,
    quantile_cont(avg_total_payment, 0.5) AS state_median_payment,
    stddev_samp(avg_covered_charges) AS state_stddev_charges,
    min(avg_covered_charges) AS state_min_charge,
    max(avg_covered_charges) AS state_max_charge,
    avg(avg_excess_readmission_ratio) AS state_avg_excess_readmission_ratio,
    stddev_samp(avg_excess_readmission_ratio) AS state_stddev_readmission_ratio,
    sum(total_readmissions) AS state_total_readmissions,
    sum(total_readmission_discharges) AS state_total_readmission_discharges,
    CASE WHEN sum(total_discharges) > 0
         THEN CAST(sum(total_payments) AS DOUBLE) / CAST(sum(total_discharges) AS DOUBLE) END
        AS state_revenue_per_discharge
FROM m JOIN labels l ON m.state_abbreviation = l.state_abbreviation
GROUP BY m.state_abbreviation
