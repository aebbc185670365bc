SELECT table_name, column_name, rule_code, record_id, min(moment) AS first_failed_at, max(moment) AS last_failed_at,
    count(*) AS observations, fixed_at
FROM (
    SELECT *, min(if(passed, moment, NULL)) OVER (PARTITION BY table_name, column_name, rule_code, record_id
        ORDER BY moment DESC) AS fixed_at
    FROM (
        SELECT table_name, column_name, rule_code, record_id, validation_timestamp AS moment,
            bool_and(is_valid) AS passed
        FROM dq_results WHERE is_valid IS NOT NULL AND validation_timestamp IS NOT NULL AND error_message IS NULL
        GROUP BY ALL
    )
)
WHERE NOT passed GROUP BY ALL
