-- uses: resolve_bindings
SELECT object_schema, bound.table_name, bound.column_name, bound.rule_code, count(DISTINCT validation_id) AS runs,
    max(validation_timestamp) FILTER (error_message IS NULL) AS last_verdict_at,
    max(validation_timestamp) FILTER (error_message IS NOT NULL) AS last_error_at,
    CASE WHEN last_verdict_at IS NULL THEN 'never' WHEN last_verdict_at < TIMESTAMP '2025-05-25' THEN 'stale'
        ELSE 'fresh' END AS state
FROM resolve_bindings AS bound
LEFT JOIN dq_results AS past
    ON upper(past.table_name) = bound.table_name AND upper(past.column_name) = bound.column_name
        AND past.rule_code = bound.rule_code
WHERE status = 'active' GROUP BY 1, 2, 3, 4
