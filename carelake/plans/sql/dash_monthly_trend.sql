-- Charge volume per month, every charge dated at the latest hospital landing.
SELECT CAST(date_trunc('month', (SELECT CAST(max(_loaded_at) AT TIME ZONE 'UTC' AS DATE)
                                  FROM hospital_general_info)) AS DATE) AS month,
       count(DISTINCT charge_key) AS charge_records,
       sum(total_discharges) AS total_discharges,
       sum(total_covered_charges) AS total_charges,
       (CAST(sum(avg_covered_charges) AS DOUBLE) / count(avg_covered_charges)) AS avg_charge
FROM fct_inpatient_charges
