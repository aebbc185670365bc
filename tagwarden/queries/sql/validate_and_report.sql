-- uses: validation_restart
SELECT table_name, column_name, rule_code, total_records, valid_records AS valid_count, error_records AS error_count,
    round(10000 * valid_records / total_records) / 100 AS success_percentage,
    coalesce(earlier_records, 0) AS earlier_records, earlier_percentage
FROM validation_restart
LEFT JOIN (
    SELECT table_name, column_name, rule_code, count(*) AS earlier_records,
        round(10000 * (count(*) FILTER (is_valid)) / count(*)) / 100 AS earlier_percentage
    FROM dq_results WHERE coalesce(validation_timestamp >= TIMESTAMP '2025-05-02', true) GROUP BY ALL
) USING (table_name, column_name, rule_code)
