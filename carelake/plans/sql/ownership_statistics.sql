-- Per ownership class distribution of cost, readmission ratio and rating.
SELECT h.hospital_ownership, count(*) AS hospital_count, sum(s.total_discharges) AS total_discharges,
       sum(s.total_payments) AS total_payments,
       avg(s.avg_total_payment) AS avg_cost, quantile_cont(s.avg_total_payment, 0.5) AS median_cost,
       stddev_samp(s.avg_total_payment) AS stddev_cost, min(s.avg_total_payment) AS min_cost,
       max(s.avg_total_payment) AS max_cost,
       avg(s.avg_excess_readmission_ratio) AS avg_readmission_ratio,
       quantile_cont(s.avg_excess_readmission_ratio, 0.5) AS median_readmission_ratio,
       stddev_samp(s.avg_excess_readmission_ratio) AS stddev_readmission_ratio,
       (CAST(sum(h.hospital_overall_rating) AS DOUBLE) / count(h.hospital_overall_rating)) AS avg_rating,
       quantile_cont(CAST(h.hospital_overall_rating AS DOUBLE), 0.5) AS median_rating,
       count(*) FILTER (WHERE h.hospital_overall_rating >= 4) AS high_rated_count,
       count(*) FILTER (WHERE h.hospital_overall_rating <= 2) AS low_rated_count
FROM fct_hospital_summary s JOIN (SELECT * FROM dim_hospitals WHERE is_current) h
    ON s.hospital_key = h.hospital_key
GROUP BY h.hospital_ownership
