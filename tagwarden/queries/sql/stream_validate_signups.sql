-- uses: resolve_bindings, signup_cells
SELECT request_id, submitted_at, column_name, rule_code, NOT unreadable AND <<verdict>> AS is_valid, unreadable
FROM (
    SELECT *, function_name = 'CHECK_MAX_AGE' AND value IS NOT NULL AND <<exact_date>> IS NULL AS unreadable
    FROM signup_cells JOIN resolve_bindings USING (column_name)
    WHERE object_schema = 'LANDING' AND table_name = 'SIGNUPS'
        AND function_name IN ('CHECK_NOT_BLANK', 'CHECK_EMAIL_FORMAT', 'CHECK_EMAIL_STRICT', 'CHECK_PHONE',
            'CHECK_MAX_AGE')
)
