-- uses: log_window
SELECT step_name, count(*) AS frequency, avg(gap) AS avg_duration_ms
FROM (
    SELECT step_name, epoch_us(logged_at) // 1000 - lag(epoch_us(logged_at) // 1000) OVER (ORDER BY logged_at, log_seq)
        AS gap
    FROM log_window WHERE step_name IN ('RULE_FOUND', 'RULE_COMPLETE')
)
GROUP BY step_name
