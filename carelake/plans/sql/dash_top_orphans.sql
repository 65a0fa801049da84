-- The 20 orphan hospital ids with the most charge records.
SELECT hospital_id, count(*) AS charge_records, sum(total_discharges) AS total_discharges,
       sum(total_covered_charges) AS total_charges, (CAST(sum(avg_covered_charges) AS DOUBLE) / count(avg_covered_charges)) AS avg_charge
FROM fct_inpatient_charges WHERE has_orphaned_hospital
GROUP BY hospital_id
ORDER BY charge_records DESC, hospital_id
LIMIT 20
