SELECT validation_id, logged_checks, coalesce(stored, 0) AS stored_checks,
    CASE sign(stored_checks - logged_checks) WHEN 0 THEN 'matched' WHEN -1 THEN 'missing_rows' WHEN 1 THEN 'extra_rows'
        ELSE 'unlogged' END AS state
FROM (
    SELECT split_part(message, ' ', 2) AS validation_id,
        sum(split_part(message, ' ', 4)::BIGINT)::BIGINT AS logged_checks
    FROM (
        SELECT DISTINCT session_id, message FROM debug_log
        WHERE procedure_name = 'VALIDATE_DATA_QUALITY' AND step_name = 'COMPLETE'
            AND regexp_full_match(message, 'Run \w+ done: \d{1,12} checks, \d{1,12} errors')
    )
    GROUP BY ALL
)
FULL JOIN (SELECT validation_id, count(*) FILTER (error_message IS NULL) AS stored FROM dq_results GROUP BY ALL)
    USING (validation_id)
