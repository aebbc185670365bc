SELECT * EXCLUDE (failures), failures / checks AS failure_rate,
    (sum(failures) OVER earlier + 1) / (sum(checks) OVER earlier + 2) AS expected_rate,
    (failure_rate - expected_rate) / sqrt(expected_rate * (1 - expected_rate) / checks) AS z_score,
    coalesce(z_score > 3 AND failure_rate > 1.5 * expected_rate, false) AS anomaly
FROM (
    SELECT table_name, column_name, rule_code, validation_timestamp::DATE AS run_date,
        count(*) AS checks, count(*) FILTER (NOT is_valid) AS failures
    FROM dq_results WHERE is_valid IS NOT NULL AND validation_timestamp IS NOT NULL AND error_message IS NULL
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY table_name, column_name, rule_code ORDER BY run_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
