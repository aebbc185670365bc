-- uses: edited_cells, resolve_bindings
SELECT c_customer_sk, column_name, rule_code, max(verdict) FILTER (NOT edited) AS was_valid,
    max(verdict) FILTER (edited) AS is_valid
FROM (
    SELECT *, <<verdict>> AS verdict
    FROM (
        SELECT c_customer_sk, column_name, unnest([original, value]) AS value, unnest([false, true]) AS edited
        FROM edited_cells WHERE edit_id IS NOT NULL
    )
    JOIN resolve_bindings USING (column_name)
    WHERE object_schema = 'CRM' AND table_name = 'CRM_CUSTOMER'
        AND function_name IN ('CHECK_NOT_BLANK', 'CHECK_EMAIL_FORMAT', 'CHECK_EMAIL_STRICT', 'CHECK_PHONE')
)
GROUP BY c_customer_sk, column_name, rule_code
