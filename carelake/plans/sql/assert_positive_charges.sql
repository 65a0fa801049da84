-- Fact rows with a zero or negative amount or discharge count.
SELECT charge_key, hospital_id, drg_code, total_discharges, avg_covered_charges, avg_total_payment,
       avg_medicare_payment
FROM fct_inpatient_charges
WHERE avg_covered_charges <= 0 OR avg_total_payment <= 0 OR avg_medicare_payment <= 0 OR total_discharges <= 0
