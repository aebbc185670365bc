-- uses: validation_restart
WITH outcomes AS (
    SELECT * FROM resolve_bindings
    LEFT JOIN validation_restart USING (table_name, column_name, rule_code)
    LEFT JOIN rule_errors USING (table_name, column_name, rule_code)
    WHERE object_schema = 'CRM'
), totals AS (
    SELECT count(*) - count(error_message) AS checks, count(error_message) AS errors FROM validate_schema
), steps(part, table_name, column_name, rule_code, step_name, record_count, message) AS (
    SELECT 1, NULL, NULL, NULL, 'START', NULL, 'Checking CRM'
    UNION ALL
    SELECT 2, table_name, column_name, rule_code, 'RULE_NOT_FOUND', NULL,
        format('{} was skipped, its status is {}', rule_code, status)
    FROM outcomes WHERE status IN ('missing', 'inactive')
    UNION ALL
    SELECT 2, table_name, column_name, rule_code, 'RULE_FOUND', NULL,
        format('{} uses {} on {}.{}', rule_code, coalesce(function_name, 'AMBIGUOUS'), table_name, column_name)
    FROM outcomes WHERE status IN ('active', 'conflict')
    UNION ALL
    SELECT 2, table_name, column_name, rule_code, 'RULE_ERROR', NULL, error_message FROM outcomes
    WHERE error_message IS NOT NULL
    UNION ALL
    SELECT 2, table_name, column_name, rule_code, 'RULE_COMPLETE', coalesce(total_records, 0),
        format('{} checked {} rows', rule_code, coalesce(total_records, 0))
    FROM outcomes WHERE status = 'active' AND error_message IS NULL
    UNION ALL
    SELECT 3, NULL, NULL, NULL, 'COMPLETE', checks,
        format('Run DQ_1748736000 done: {} checks, {} errors', checks, errors)
    FROM totals WHERE checks + errors > 0
    UNION ALL
    SELECT 3, NULL, NULL, NULL, 'NO_RULES_FOUND', NULL, 'No data quality rules found for: CRM' FROM totals
    WHERE checks + errors = 0
)
SELECT row_number() OVER (ORDER BY part, table_name, column_name, rule_code, step_name <> 'RULE_FOUND') AS seq,
    'VALIDATE_DATA_QUALITY' AS procedure_name, 'DQ_1748736000' AS session_id, step_name,
    CASE WHEN step_name = 'RULE_ERROR' THEN 'ERROR' WHEN step_name IN ('RULE_NOT_FOUND', 'NO_RULES_FOUND')
        THEN 'WARNING' ELSE 'INFO' END AS log_level,
    table_name, column_name, rule_code, record_count, message
FROM steps
