-- uses: judged_bindings
SELECT table_name, column_name, rule_code, 'ERROR' AS record_id, false AS is_valid,
    format('Error processing rule {}: {}', rule_code, cause) AS error_message
FROM judged_bindings WHERE cause IS NOT NULL
