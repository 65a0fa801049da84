-- Gap-free sequence number over deduplicated readmissions in business-key order.
SELECT facility_id, measure_name, start_date, end_date,
       row_number() OVER (ORDER BY facility_id, measure_name, coalesce(start_date, DATE '1900-01-01'),
                                   coalesce(end_date, DATE '1900-01-01')) AS unique_sequence_id
FROM dedupe_readmissions
