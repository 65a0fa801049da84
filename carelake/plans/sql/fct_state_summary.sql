-- Per-state summary built over the literal repetition: summary row x hospital row x geography key of the state.
WITH m AS (
    SELECT s.*, h.state AS state_abbreviation, g.census_region, g.census_division
    FROM fct_hospital_summary s
    JOIN (SELECT hospital_key, state FROM dim_hospitals WHERE is_current) h ON s.hospital_key = h.hospital_key
    JOIN (SELECT DISTINCT state_abbreviation, geography_key, census_region, census_division FROM dim_geography) g
        ON h.state = g.state_abbreviation
)
SELECT
    md5(state_abbreviation) AS state_summary_key,
    state_abbreviation,
    max(census_region) AS census_region,
    max(census_division) AS census_division,
    count(DISTINCT hospital_key) AS hospital_count,
    sum(total_discharges) AS state_total_discharges,
    sum(total_covered_charges) AS state_total_covered_charges,
    sum(total_payments) AS state_total_payments,
    sum(total_medicare_payments) AS state_total_medicare_payments,
    avg(avg_covered_charges) AS state_avg_covered_charges,
    avg(avg_total_payment) AS state_avg_total_payment,
    avg(avg_medicare_payment) AS state_avg_medicare_payment,
    avg(avg_markup_ratio) AS state_avg_markup_ratio,
    quantile_cont(avg_covered_charges, 0.5) AS state_median_charge,
    quantile_cont(avg_total_payment, 0.5) AS state_median_payment,
    stddev_samp(avg_covered_charges) AS state_stddev_charges,
    stddev_samp(avg_total_payment) AS state_stddev_payments,
    min(avg_covered_charges) AS state_min_charge,
    max(avg_covered_charges) AS state_max_charge,
    avg(avg_excess_readmission_ratio) AS state_avg_excess_readmission_ratio,
    avg(weighted_excess_ratio) AS state_weighted_excess_ratio,
    sum(total_readmissions) AS state_total_readmissions,
    sum(total_readmission_discharges) AS state_total_readmission_discharges,
    stddev_samp(avg_excess_readmission_ratio) AS state_stddev_readmission_ratio,
    min(avg_excess_readmission_ratio) AS state_best_readmission_ratio,
    max(avg_excess_readmission_ratio) AS state_worst_readmission_ratio,
    CASE WHEN sum(total_discharges) > 0
         THEN CAST(sum(total_payments) AS DOUBLE) / CAST(sum(total_discharges) AS DOUBLE) END
        AS state_revenue_per_discharge,
    CASE WHEN sum(total_readmission_discharges) > 0
         THEN CAST(sum(total_readmissions) AS DOUBLE) / CAST(sum(total_readmission_discharges) AS DOUBLE) END
        AS state_overall_readmission_rate
FROM m
GROUP BY state_abbreviation
