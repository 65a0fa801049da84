-- Labelled business-rule warnings.
SELECT 'covered_charges_below_medicare' AS rule, charge_key AS record_key, hospital_id,
       CAST(avg_covered_charges_original AS DOUBLE) AS value_checked,
       CAST(avg_medicare_payment AS DOUBLE) AS limit_value
FROM fct_inpatient_charges WHERE avg_covered_charges_original < avg_medicare_payment
UNION ALL
SELECT 'total_payment_below_medicare', charge_key, hospital_id, CAST(avg_total_payment AS DOUBLE),
       CAST(avg_medicare_payment AS DOUBLE)
FROM fct_inpatient_charges WHERE avg_total_payment < avg_medicare_payment
UNION ALL
SELECT 'readmissions_exceed_discharges', readmission_key, facility_id, CAST(number_of_readmissions AS DOUBLE),
       CAST(number_of_discharges AS DOUBLE)
FROM fct_readmissions WHERE number_of_readmissions > number_of_discharges
