SELECT table_name, date_trunc('hour', validation_timestamp) AS window_start,
    count(*) FILTER (error_message IS NULL) AS checks,
    count(*) FILTER (error_message IS NULL AND NOT is_valid) AS failed_checks, count(error_message) AS error_records,
    error_records > 0 OR 5 * failed_checks > checks AS alert
FROM dq_results WHERE validation_timestamp IS NOT NULL GROUP BY 1, 2
