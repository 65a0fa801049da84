-- The smallest geography key of each state.
SELECT state_abbreviation, min(geography_key) AS geography_key
FROM dim_geography WHERE state_abbreviation IS NOT NULL
GROUP BY state_abbreviation
