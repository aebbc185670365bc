SELECT *, 100 * valid_count / total_records AS success_percentage,
    lag(100 * valid_count / total_records) OVER by_day AS previous_percentage,
    100 * sum(valid_count) OVER last_week / sum(total_records) OVER last_week AS week_percentage
FROM (
    SELECT table_name, column_name, rule_code, validation_timestamp::DATE AS run_date,
        count(*) AS total_records, count(*) FILTER (is_valid) AS valid_count
    FROM dq_results WHERE validation_timestamp IS NOT NULL AND error_message IS NULL GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY table_name, column_name, rule_code ORDER BY run_date),
    last_week AS (PARTITION BY table_name, column_name, rule_code ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING)
