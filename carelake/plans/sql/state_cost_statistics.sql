-- Per state spread of hospital cost totals.
SELECT state_abbreviation, count(*) AS hospital_count,
       avg(total_hospital_discharges) AS avg_state_discharges,
       stddev_samp(total_hospital_discharges) AS stddev_state_discharges,
       avg(avg_charge_per_drg) AS avg_state_charge_per_drg,
       avg(avg_payment_per_drg) AS avg_state_payment_per_drg,
       quantile_cont(avg_charge_per_drg, 0.5) AS median_state_charge,
       quantile_cont(avg_payment_per_drg, 0.5) AS median_state_payment
FROM hospital_cost_totals GROUP BY state_abbreviation
