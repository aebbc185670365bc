-- uses: clean_table, resolve_bindings
SELECT phase, column_name, rule_code, count(*) AS total_records, count(*) FILTER (is_valid) AS valid_records,
    count(*) FILTER (NOT is_valid) AS invalid_records, count(*) FILTER (is_valid IS NULL) AS unknown_records
FROM (
    SELECT *, <<verdict>> AS is_valid
    FROM (
        SELECT 'before' AS phase, column_name, value FROM customer_cells
        UNION ALL SELECT 'after', column_name, value FROM cleaned_cells SEMI JOIN clean_table USING (c_customer_sk)
    )
    JOIN resolve_bindings USING (column_name)
    WHERE object_schema = 'CRM' AND table_name = 'CRM_CUSTOMER'
        AND function_name IN ('CHECK_NOT_BLANK', 'CHECK_EMAIL_FORMAT', 'CHECK_EMAIL_STRICT', 'CHECK_PHONE',
            'CHECK_MAX_AGE')
)
GROUP BY phase, column_name, rule_code
HAVING NOT bool_or(value IS NOT NULL AND is_valid IS NULL)
