-- One row per current hospital row: charge and readmission totals, zero-filled.
WITH c AS (
    SELECT hospital_key,
           count(DISTINCT drg_code) AS distinct_drg_count,
           sum(total_discharges) AS total_discharges,
           sum(total_covered_charges) AS total_covered_charges,
           sum(total_payments) AS total_payments,
           sum(total_medicare_payments) AS total_medicare_payments,
           (CAST(sum(avg_covered_charges) AS DOUBLE) / count(avg_covered_charges)) AS avg_covered_charges,
           (CAST(sum(avg_total_payment) AS DOUBLE) / count(avg_total_payment)) AS avg_total_payment,
           (CAST(sum(avg_medicare_payment) AS DOUBLE) / count(avg_medicare_payment)) AS avg_medicare_payment,
           avg(markup_ratio) AS avg_markup_ratio,
           quantile_cont(CAST(avg_covered_charges AS DOUBLE), 0.5) AS median_charge,
           quantile_cont(CAST(avg_total_payment AS DOUBLE), 0.5) AS median_payment
    FROM fct_inpatient_charges WHERE hospital_key IS NOT NULL GROUP BY hospital_key
), r AS (
    SELECT hospital_key,
           count(DISTINCT measure_name) AS readmission_measure_count,
           sum(number_of_discharges) AS total_readmission_discharges,
           sum(number_of_readmissions) AS total_readmissions,
           (CAST(sum(excess_readmission_ratio) AS DOUBLE) / count(excess_readmission_ratio)) AS avg_excess_readmission_ratio,
           (CAST(sum(predicted_readmission_rate) AS DOUBLE) / count(predicted_readmission_rate)) AS avg_predicted_rate,
           (CAST(sum(expected_readmission_rate) AS DOUBLE) / count(expected_readmission_rate)) AS avg_expected_rate,
           CAST(sum(excess_readmission_ratio * number_of_discharges) AS DOUBLE)
               / CAST(sum(number_of_discharges) AS DOUBLE) AS weighted_excess_ratio
    FROM fct_readmissions WHERE hospital_key IS NOT NULL GROUP BY hospital_key
)
SELECT h.hospital_key, h.facility_id,
       coalesce(c.distinct_drg_count, 0) AS distinct_drg_count,
       coalesce(c.total_discharges, 0) AS total_discharges,
       coalesce(c.total_covered_charges, 0) AS total_covered_charges,
       coalesce(c.total_payments, 0) AS total_payments,
       coalesce(c.total_medicare_payments, 0) AS total_medicare_payments,
       c.avg_covered_charges, c.avg_total_payment, c.avg_medicare_payment, c.avg_markup_ratio,
       c.median_charge, c.median_payment,
       coalesce(r.readmission_measure_count, 0) AS readmission_measure_count,
       coalesce(r.total_readmission_discharges, 0) AS total_readmission_discharges,
       coalesce(r.total_readmissions, 0) AS total_readmissions,
       r.avg_excess_readmission_ratio, r.avg_predicted_rate, r.avg_expected_rate, r.weighted_excess_ratio,
       CASE WHEN c.total_discharges > 0 AND r.total_readmission_discharges > 0
            THEN CAST(r.total_readmissions AS DOUBLE) / CAST(c.total_discharges AS DOUBLE) END
           AS overall_readmission_rate,
       CASE WHEN c.total_discharges > 0
            THEN CAST(c.total_payments AS DOUBLE) / CAST(c.total_discharges AS DOUBLE) END AS revenue_per_discharge
FROM (SELECT hospital_key, facility_id FROM dim_hospitals WHERE is_current) h
LEFT JOIN c ON h.hospital_key = c.hospital_key
LEFT JOIN r ON h.hospital_key = r.hospital_key
