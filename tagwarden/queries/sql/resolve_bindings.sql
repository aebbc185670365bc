-- uses: current_tags, merge_rule_catalog
SELECT DISTINCT object_schema, object_name AS table_name, column_name, tag_value AS rule_code,
    coalesce(status, 'missing') AS status, definition AS function_name
FROM current_tags LEFT JOIN merge_rule_catalog ON source = 'dq_rules' AND rule_code = tag_value
WHERE starts_with(tag_name, 'DATA_QUALITY_RULE')
