SELECT validation_id, count(*) FILTER (error_message IS NULL) AS records_processed,
    count(*) FILTER (error_message IS NULL AND NOT is_valid) AS failed_checks,
    count(DISTINCT [table_name, column_name, rule_code]) FILTER (error_message IS NOT NULL) AS rules_with_errors,
    count(DISTINCT table_name) AS tables_checked, min(validation_timestamp) AS first_at,
    max(validation_timestamp) AS last_at
FROM dq_results GROUP BY validation_id
