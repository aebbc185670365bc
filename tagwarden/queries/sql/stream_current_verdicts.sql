SELECT table_name, column_name, rule_code, record_id, validation_id, is_valid, validation_timestamp
FROM dq_results WHERE error_message IS NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, column_name, rule_code, record_id
    ORDER BY validation_timestamp DESC NULLS LAST, validation_id DESC, is_valid NULLS LAST
) = 1
