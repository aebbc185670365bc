-- uses: validation_restart
SELECT column_name, rule_code, total_records, valid_records, invalid_records, error_records
FROM validation_restart
SEMI JOIN (
    SELECT object_name AS table_name, column_name, tag_value AS rule_code FROM current_tags
    WHERE object_schema = 'CRM' AND object_name = 'APP_CUSTOMERS' AND starts_with(tag_name, 'DATA_QUALITY_RULE')
        AND (column_name, tag_schema, tag_name)
            NOT IN (('EMAIL', 'DATA_QUALITY', 'DATA_QUALITY_RULE'),
                ('FULL_NAME', 'DATA_QUALITY', 'DATA_QUALITY_RULE_9'))
) USING (table_name, column_name, rule_code)
UNION ALL
SELECT column_name, 'U001', count(*), count(*) FILTER (length(value) <= 40), count(*) FILTER (length(value) > 40), 0
FROM schema_cells WHERE table_name = 'APP_CUSTOMERS' AND column_name IN ('EMAIL', 'FULL_NAME') GROUP BY column_name
