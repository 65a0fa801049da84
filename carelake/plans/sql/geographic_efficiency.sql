-- States ranked by mean payment and readmission ratio with regional z-scores.
WITH b AS (
    SELECT state_abbreviation, census_region, census_division, hospital_count, state_avg_total_payment,
           state_median_payment, state_avg_excess_readmission_ratio, state_revenue_per_discharge,
           CAST(rank() OVER (ORDER BY state_avg_total_payment ASC NULLS LAST) AS INTEGER) AS rank_lowest_cost,
           CAST(rank() OVER (ORDER BY state_avg_excess_readmission_ratio ASC NULLS LAST) AS INTEGER)
               AS rank_best_quality,
           CAST(dense_rank() OVER (PARTITION BY census_region ORDER BY state_avg_total_payment ASC NULLS LAST)
                AS INTEGER) AS region_cost_rank,
           CAST(ntile(4) OVER (ORDER BY state_avg_total_payment ASC NULLS LAST, state_abbreviation) AS INTEGER)
               AS cost_quartile,
           CAST(ntile(10) OVER (ORDER BY state_avg_excess_readmission_ratio ASC NULLS LAST, state_abbreviation)
                AS INTEGER) AS quality_decile,
           avg(state_avg_total_payment) OVER (PARTITION BY census_region) AS region_avg_cost,
           stddev_samp(state_avg_total_payment) OVER (PARTITION BY census_region) AS region_stddev_cost
    FROM fct_state_summary
), z AS (
    SELECT *, CASE WHEN region_stddev_cost > 0
                   THEN (state_avg_total_payment - region_avg_cost) / region_stddev_cost END AS cost_z_score
    FROM b
)
SELECT *, (1 - abs(cost_z_score)) * (2 - state_avg_excess_readmission_ratio) AS efficiency_score
FROM z ORDER BY efficiency_score DESC NULLS LAST, state_abbreviation
