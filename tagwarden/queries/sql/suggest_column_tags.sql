-- uses: text_cells, resolve_bindings
SELECT table_name, column_name, function_name, count(*) FILTER (trim(value, ' ') <> '') AS filled_cells,
    count(*) FILTER (<<verdict>>) AS passing_cells, count(status) > 0 AS tagged,
    NOT tagged AND filled_cells > 0 AND 10 * passing_cells >= 7 * filled_cells AS suggested
FROM (
    SELECT *, unnest(['CHECK_EMAIL_FORMAT', 'CHECK_EMAIL_STRICT', 'CHECK_PHONE']) AS function_name
    FROM schema_columns WHERE column_type = 'VARCHAR'
)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (rule_code) FROM resolve_bindings)
    USING (object_schema, table_name, column_name, function_name)
LEFT JOIN text_cells USING (object_schema, table_name, column_name)
GROUP BY table_name, column_name, function_name
