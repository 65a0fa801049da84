-- Ownership classes ranked by cost, quality and rating with a blended score.
SELECT hospital_ownership, avg_cost, avg_readmission_ratio, avg_rating,
       CAST(rank() OVER (ORDER BY avg_cost ASC NULLS LAST) AS INTEGER) AS rank_lowest_cost,
       CAST(rank() OVER (ORDER BY avg_readmission_ratio ASC NULLS LAST) AS INTEGER) AS rank_best_quality,
       CAST(rank() OVER (ORDER BY avg_rating DESC NULLS FIRST) AS INTEGER) AS rank_highest_rating,
       CAST(ntile(4) OVER (ORDER BY avg_cost ASC NULLS LAST, hospital_ownership) AS INTEGER) AS cost_quartile,
       avg(avg_cost) OVER () AS overall_avg_cost,
       avg(avg_readmission_ratio) OVER () AS overall_avg_readmission_ratio,
       avg(avg_rating) OVER () AS overall_avg_rating,
       avg_cost - avg(avg_cost) OVER () AS cost_difference_from_avg,
       avg_readmission_ratio - avg(avg_readmission_ratio) OVER () AS readmission_difference_from_avg,
       CASE WHEN avg(avg_cost) OVER () > 0 AND avg(avg_readmission_ratio) OVER () > 0
                 AND avg_cost <> 0 AND avg_readmission_ratio <> 0
            THEN 0.5 * avg(avg_cost) OVER () / avg_cost
                 + 0.5 * avg(avg_readmission_ratio) OVER () / avg_readmission_ratio END AS performance_score
FROM ownership_statistics
