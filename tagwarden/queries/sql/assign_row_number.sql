SELECT row_number() OVER (ORDER BY validation_timestamp NULLS LAST, validation_id, table_name, column_name, rule_code,
    record_id) AS row_num,
    validation_timestamp, validation_id, table_name, column_name, rule_code, record_id
FROM dq_results
