-- uses: latest_run
SELECT table_name, column_name, rule_code, description, count(*) AS total_records,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS invalid_count, count(error_message) AS error_count,
    round(10000 * valid_count / total_records) / 100 AS success_percentage
FROM dq_results SEMI JOIN latest_run USING (validation_id)
JOIN (SELECT DISTINCT rule_code, description FROM dq_rules) USING (rule_code)
GROUP BY table_name, column_name, rule_code, description
