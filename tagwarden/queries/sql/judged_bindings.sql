-- The active and conflicting bindings of the schema CRM, with the `cause` if they are broken.
-- uses: resolve_bindings, schema_cells, schema_columns
SELECT table_name, column_name, rule_code, function_name, CASE
    WHEN status = 'conflict' THEN 'its active definitions name different functions'
    WHEN table_name NOT IN ('APP_CUSTOMERS', 'CRM_CUSTOMER') THEN 'table ' || table_name || ' does not exist'
    WHEN column_type IS NULL THEN 'column ' || column_name || ' does not exist'
    WHEN function_name NOT IN ('CHECK_NOT_BLANK', 'CHECK_EMAIL_FORMAT', 'CHECK_EMAIL_STRICT', 'CHECK_PHONE',
        'CHECK_MAX_AGE')
        THEN 'function ' || function_name || ' is unknown'
    WHEN function_name = 'CHECK_MAX_AGE' AND unreadable
        THEN 'column ' || column_name || ' holds a value that is not a date'
END AS cause
FROM resolve_bindings
LEFT JOIN schema_columns USING (object_schema, table_name, column_name)
LEFT JOIN (
    SELECT table_name, column_name, bool_or(value IS NOT NULL AND <<exact_date>> IS NULL) AS unreadable
    FROM schema_cells GROUP BY ALL
) USING (table_name, column_name)
WHERE object_schema = 'CRM' AND status IN ('active', 'conflict')
