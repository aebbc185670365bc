-- uses: rule_errors
SELECT 'DQ_1748736000' AS validation_id, *, TIMESTAMP '2025-06-01' AS validation_timestamp
FROM (
    SELECT * FROM rule_errors
    UNION ALL
    SELECT table_name, column_name, rule_code, record_id, <<verdict>>, NULL
    FROM judged_bindings JOIN schema_cells USING (table_name, column_name) WHERE cause IS NULL
)
