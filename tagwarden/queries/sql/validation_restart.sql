-- uses: validate_schema
SELECT table_name, column_name, rule_code, count(*) AS total_records, count(DISTINCT record_id) AS distinct_records,
    count(*) FILTER (is_valid) AS valid_records,
    count(*) FILTER (NOT is_valid AND error_message IS NULL) AS invalid_records,
    count(error_message) AS error_records
FROM validate_schema GROUP BY ALL
