SELECT session_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS events,
    count(*) FILTER (log_level = 'ERROR') AS errors, last(step_name ORDER BY logged_at, log_seq) AS last_step,
    coalesce(last_step NOT IN ('COMPLETE', 'NO_RULES_FOUND', 'FATAL_ERROR'), true) AS stalled
FROM (
    SELECT *, count(*) FILTER (silence > INTERVAL 300 SECONDS) OVER (PARTITION BY session_id
        ORDER BY logged_at, log_seq) AS burst
    FROM (
        SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY session_id ORDER BY logged_at, log_seq) AS silence
        FROM debug_log WHERE logged_at IS NOT NULL
    )
)
GROUP BY session_id, burst
