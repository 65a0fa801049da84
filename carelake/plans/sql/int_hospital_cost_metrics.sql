-- Hospital cost totals with state statistics, global ranks and tiles, and per-state windows.
SELECT t.hospital_id, t.hospital_name, t.state_abbreviation, t.total_hospital_discharges, t.total_covered_charges,
       t.total_payments, t.total_medicare_payments, t.distinct_drg_count, t.avg_charge_per_drg,
       t.avg_payment_per_drg, t.avg_medicare_payment_per_drg, t.markup_ratio, t.medicare_payment_ratio,
       s.hospital_count AS state_hospital_count, s.avg_state_discharges, s.stddev_state_discharges,
       s.avg_state_charge_per_drg, s.avg_state_payment_per_drg, s.median_state_charge, s.median_state_payment,
       CAST(rank() OVER (ORDER BY t.total_hospital_discharges DESC) AS INTEGER) AS rank_by_volume,
       CAST(dense_rank() OVER (ORDER BY t.avg_charge_per_drg DESC) AS INTEGER) AS rank_by_avg_charge,
       CAST(row_number() OVER (PARTITION BY t.state_abbreviation ORDER BY t.total_hospital_discharges DESC,
                               t.hospital_id, t.hospital_name) AS INTEGER) AS state_volume_rank,
       CAST(ntile(10) OVER (ORDER BY t.avg_charge_per_drg, t.hospital_id, t.hospital_name,
                            t.state_abbreviation) AS INTEGER) AS charge_percentile_decile,
       CAST(ntile(4) OVER (ORDER BY t.avg_payment_per_drg, t.hospital_id, t.hospital_name,
                           t.state_abbreviation) AS INTEGER) AS payment_percentile_quartile,
       avg(t.avg_charge_per_drg) OVER (PARTITION BY t.state_abbreviation) AS state_avg_charge_window,
       stddev_samp(t.avg_charge_per_drg) OVER (PARTITION BY t.state_abbreviation) AS state_stddev_charge_window,
       CASE WHEN stddev_samp(t.avg_charge_per_drg) OVER (PARTITION BY t.state_abbreviation) > 0
            THEN (t.avg_charge_per_drg - avg(t.avg_charge_per_drg) OVER (PARTITION BY t.state_abbreviation))
                 / stddev_samp(t.avg_charge_per_drg) OVER (PARTITION BY t.state_abbreviation) END AS charge_z_score,
       sum(t.total_hospital_discharges) OVER (ORDER BY t.total_hospital_discharges DESC) AS running_total_discharges,
       sum(t.total_hospital_discharges) OVER (PARTITION BY t.state_abbreviation
                                              ORDER BY t.total_hospital_discharges DESC)
           AS state_running_total_discharges,
       first_value(t.avg_charge_per_drg) OVER w AS state_top_charge,
       last_value(t.avg_charge_per_drg) OVER w AS state_bottom_charge,
       lag(t.avg_charge_per_drg) OVER v AS prev_hospital_charge,
       lead(t.avg_charge_per_drg) OVER v AS next_hospital_charge
FROM hospital_cost_totals t
LEFT JOIN state_cost_statistics s ON t.state_abbreviation = s.state_abbreviation
WINDOW v AS (PARTITION BY t.state_abbreviation ORDER BY t.total_hospital_discharges DESC, t.hospital_id,
             t.hospital_name),
       w AS (PARTITION BY t.state_abbreviation ORDER BY t.total_hospital_discharges DESC, t.hospital_id,
             t.hospital_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
