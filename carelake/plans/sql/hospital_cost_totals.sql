-- Per hospital cost totals from staged charges.
SELECT hospital_id, hospital_name, state_abbreviation,
       sum(total_discharges) AS total_hospital_discharges,
       CAST(sum(avg_covered_charges * total_discharges) AS DECIMAL(38, 2)) AS total_covered_charges,
       CAST(sum(avg_total_payment * total_discharges) AS DECIMAL(38, 2)) AS total_payments,
       CAST(sum(avg_medicare_payment * total_discharges) AS DECIMAL(38, 2)) AS total_medicare_payments,
       count(DISTINCT drg_code) AS distinct_drg_count,
       (CAST(sum(avg_covered_charges) AS DOUBLE) / count(avg_covered_charges)) AS avg_charge_per_drg,
       (CAST(sum(avg_total_payment) AS DOUBLE) / count(avg_total_payment)) AS avg_payment_per_drg,
       (CAST(sum(avg_medicare_payment) AS DOUBLE) / count(avg_medicare_payment)) AS avg_medicare_payment_per_drg,
       CASE WHEN sum(avg_medicare_payment * total_discharges) > 0
            THEN CAST(sum(avg_covered_charges * total_discharges) AS DOUBLE)
                 / CAST(sum(avg_medicare_payment * total_discharges) AS DOUBLE) END AS markup_ratio,
       CASE WHEN sum(avg_total_payment * total_discharges) > 0
            THEN CAST(sum(avg_medicare_payment * total_discharges) AS DOUBLE)
                 / CAST(sum(avg_total_payment * total_discharges) AS DOUBLE) END AS medicare_payment_ratio
FROM stg_ipps_charges
WHERE total_discharges > 0 AND avg_covered_charges > 0 AND avg_total_payment > 0
GROUP BY hospital_id, hospital_name, state_abbreviation
