-- Hospital readmission totals with state statistics, global ranks and tiles, and per-state windows.
SELECT t.facility_id, t.facility_name, t.state, t.measure_count, t.total_discharges, t.total_readmissions,
       t.avg_excess_readmission_ratio, t.avg_predicted_rate, t.avg_expected_rate, t.weighted_excess_ratio,
       s.state_hospital_count, s.state_avg_excess_ratio, s.state_stddev_excess_ratio, s.state_median_excess_ratio,
       CAST(rank() OVER (ORDER BY t.avg_excess_readmission_ratio) AS INTEGER) AS rank_best_performance,
       CAST(dense_rank() OVER (ORDER BY t.avg_excess_readmission_ratio DESC) AS INTEGER) AS rank_worst_performance,
       CAST(row_number() OVER (PARTITION BY t.state ORDER BY t.avg_excess_readmission_ratio, t.facility_id,
                               t.facility_name) AS INTEGER) AS state_rank,
       CAST(ntile(5) OVER (ORDER BY t.avg_excess_readmission_ratio, t.facility_id, t.facility_name, t.state)
            AS INTEGER) AS performance_quintile,
       CAST(ntile(10) OVER (ORDER BY t.avg_excess_readmission_ratio, t.facility_id, t.facility_name, t.state)
            AS INTEGER) AS performance_decile,
       avg(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state) AS state_avg_window,
       stddev_samp(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state) AS state_stddev_window,
       CASE WHEN stddev_samp(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state) > 0
            THEN (t.avg_excess_readmission_ratio - avg(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state))
                 / stddev_samp(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state) END
           AS performance_z_score,
       sum(t.total_discharges) OVER (ORDER BY t.avg_excess_readmission_ratio) AS running_total_discharges,
       min(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state) AS state_best_ratio,
       max(t.avg_excess_readmission_ratio) OVER (PARTITION BY t.state) AS state_worst_ratio
FROM hospital_readmission_totals t
LEFT JOIN state_readmission_statistics s ON t.state = s.state
