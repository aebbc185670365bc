-- uses: validation_events
SELECT first(log_seq ORDER BY logged_at, log_seq) AS start_seq, session_id, min(logged_at) AS started_at,
    epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS duration_us,
    count(*) FILTER (step_name = 'RULE_COMPLETE') AS rules_completed,
    count(*) FILTER (step_name = 'RULE_NOT_FOUND') AS rules_skipped,
    count(*) FILTER (step_name = 'RULE_ERROR') AS rules_failed,
    coalesce(first(step_name ORDER BY logged_at,
        log_seq) FILTER (step_name IN ('COMPLETE', 'NO_RULES_FOUND', 'FATAL_ERROR')), 'UNFINISHED') AS outcome
FROM (
    SELECT *, count(*) FILTER (step_name = 'START') OVER (PARTITION BY session_id ORDER BY logged_at, log_seq) AS starts
    FROM validation_events
)
WHERE starts > 0 GROUP BY session_id, starts
