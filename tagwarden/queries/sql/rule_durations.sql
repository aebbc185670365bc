-- uses: validation_events
SELECT split_part(message, ' ', 1) AS rule_code, split_part(message, ' ', 5) AS target, count(*) AS executions,
    count(duration) AS completed, sum(duration)::BIGINT AS total_us, max(duration) AS max_us,
    median(duration::DOUBLE) AS median_us
FROM (
    SELECT *, if(lead(step_name) OVER in_session = 'RULE_COMPLETE',
        epoch_us(lead(logged_at) OVER in_session) - epoch_us(logged_at), NULL) AS duration
    FROM validation_events WHERE step_name IN ('START', 'RULE_FOUND', 'RULE_COMPLETE', 'RULE_ERROR')
    WINDOW in_session AS (PARTITION BY session_id ORDER BY logged_at, log_seq)
)
WHERE step_name = 'RULE_FOUND' AND regexp_full_match(message, '[\w.]+ uses [\w.]+ on [\w.]+')
GROUP BY ALL
