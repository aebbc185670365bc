-- uses: latest_run
SELECT table_name, column_name, rule_code, count(*) AS total_records,
    count(*) FILTER (is_valid AND error_message IS NULL) AS valid_records,
    count(*) FILTER (NOT is_valid AND error_message IS NULL) AS invalid_records,
    count(error_message) AS error_records
FROM dq_results SEMI JOIN latest_run USING (validation_id) GROUP BY ALL ORDER BY ALL
