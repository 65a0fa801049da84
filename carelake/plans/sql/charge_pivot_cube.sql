-- Charge totals per state, ownership, DRG category and rural-urban class with every subtotal; 'ALL' stands for any value.
WITH owners AS (
    SELECT facility_id, CASE WHEN count(DISTINCT hospital_ownership) = 1 THEN min(hospital_ownership) END AS hospital_ownership
    FROM stg_hospitals_corrected
    GROUP BY facility_id
),
charges AS (
    SELECT s.hospital_id, s.total_discharges AS n,
           coalesce(s.state_abbreviation, 'Unknown') AS state,
           coalesce(o.hospital_ownership, 'Unknown') AS owner,
           CASE WHEN try_cast(substr(s.drg_code, 1, 2) AS INTEGER) BETWEEN 1 AND 9 THEN 'Pre-Major Diagnostic Categories'
                WHEN try_cast(substr(s.drg_code, 1, 2) AS INTEGER) BETWEEN 10 AND 39 THEN 'Nervous System'
                WHEN try_cast(substr(s.drg_code, 1, 2) AS INTEGER) BETWEEN 40 AND 57 THEN 'Eye'
                WHEN try_cast(substr(s.drg_code, 1, 2) AS INTEGER) BETWEEN 58 AND 99 THEN 'Ear, Nose, Mouth & Throat'
                ELSE 'Other' END AS category,
           CASE WHEN floor(try_cast(s.ruca_code AS DOUBLE)) BETWEEN 1 AND 3 THEN 'Urban'
                WHEN floor(try_cast(s.ruca_code AS DOUBLE)) BETWEEN 4 AND 6 THEN 'Large Rural'
                WHEN floor(try_cast(s.ruca_code AS DOUBLE)) BETWEEN 7 AND 9 THEN 'Small Rural'
                WHEN floor(try_cast(s.ruca_code AS DOUBLE)) = 10 THEN 'Remote Rural'
                ELSE 'Unknown' END AS place,
           CASE WHEN s.avg_medicare_payment IS NOT NULL
                THEN least(greatest(s.avg_covered_charges, s.avg_medicare_payment), 9999999.00) * s.total_discharges END AS charge,
           s.avg_total_payment * s.total_discharges AS payment
    FROM (SELECT DISTINCT * FROM stg_ipps_charges WHERE total_discharges > 0 AND avg_covered_charges > 0) s
    LEFT JOIN owners o ON s.hospital_id = o.facility_id
)
SELECT CASE WHEN grouping(state) = 0 THEN state ELSE 'ALL' END AS state_abbreviation,
       CASE WHEN grouping(owner) = 0 THEN owner ELSE 'ALL' END AS hospital_ownership,
       CASE WHEN grouping(category) = 0 THEN category ELSE 'ALL' END AS drg_category_description,
       CASE WHEN grouping(place) = 0 THEN place ELSE 'ALL' END AS urban_rural_classification,
       count(DISTINCT hospital_id) AS hospitals, count(*) AS charge_records, CAST(sum(n) AS BIGINT) AS total_discharges,
       sum(charge) AS total_covered_charges, sum(payment) AS total_payments
FROM charges
GROUP BY CUBE (state, owner, category, place)
