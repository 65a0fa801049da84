-- One row per geography key, fractional RUCA floored, southern divisions fixed.
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY geography_key
                                 ORDER BY county NULLS LAST, state_fips_code NULLS LAST, ruca_code NULLS LAST,
                                          ruca_description NULLS LAST) AS rn
    FROM dim_geography
)
SELECT geography_key, state_abbreviation, state_fips_code, city, zip_code, county, ruca_code, ruca_description,
       CASE
           WHEN floor(try_cast(ruca_code AS DOUBLE)) IN (1, 2, 3) THEN 'Urban'
           WHEN floor(try_cast(ruca_code AS DOUBLE)) IN (4, 5, 6) THEN 'Large Rural'
           WHEN floor(try_cast(ruca_code AS DOUBLE)) IN (7, 8, 9) THEN 'Small Rural'
           WHEN floor(try_cast(ruca_code AS DOUBLE)) = 10 THEN 'Remote Rural'
           ELSE 'Unknown'
       END AS urban_rural_classification,
       census_region,
       CASE
           WHEN state_abbreviation IN ('DE', 'MD', 'DC', 'VA', 'WV', 'NC', 'SC', 'GA', 'FL') THEN 'South Atlantic'
           WHEN state_abbreviation IN ('KY', 'TN', 'AL', 'MS') THEN 'East South Central'
           ELSE census_division
       END AS census_division
FROM p WHERE rn = 1
