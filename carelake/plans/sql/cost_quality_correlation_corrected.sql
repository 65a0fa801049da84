-- Per rating statistics with the rating correlations taken over all rated hospitals.
WITH b AS (
    SELECT s.*, h.hospital_overall_rating AS rating
    FROM fct_hospital_summary s JOIN (SELECT * FROM dim_hospitals WHERE is_current) h
        ON s.hospital_key = h.hospital_key
    WHERE h.hospital_overall_rating IS NOT NULL AND s.total_payments > 0
)
SELECT
    (SELECT CASE WHEN regr_sxx(avg_total_payment, CAST(rating AS DOUBLE)) > 0
                      AND regr_syy(avg_total_payment, CAST(rating AS DOUBLE)) > 0
                 THEN corr(CAST(rating AS DOUBLE), avg_total_payment) END FROM b) AS cost_rating_correlation,
    (SELECT CASE WHEN regr_sxx(avg_excess_readmission_ratio, CAST(rating AS DOUBLE)) > 0
                      AND regr_syy(avg_excess_readmission_ratio, CAST(rating AS DOUBLE)) > 0
                 THEN corr(CAST(rating AS DOUBLE), avg_excess_readmission_ratio) END FROM b)
        AS quality_readmission_correlation,
    CASE WHEN regr_sxx(avg_excess_readmission_ratio, avg_total_payment) > 0
              AND regr_syy(avg_excess_readmission_ratio, avg_total_payment) > 0
         THEN corr(avg_total_payment, avg_excess_readmission_ratio) END AS cost_readmission_correlation,
    rating,
    count(*) AS hospital_count,
    avg(avg_total_payment) AS avg_cost_by_rating,
    stddev_samp(avg_total_payment) AS stddev_cost_by_rating,
    avg(avg_excess_readmission_ratio) AS avg_readmission_by_rating,
    var_samp(avg_total_payment) AS cost_variance,
    var_samp(avg_excess_readmission_ratio) AS readmission_variance
FROM b GROUP BY rating ORDER BY rating
