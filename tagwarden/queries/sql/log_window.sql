-- uses: validation_events
SELECT * FROM validation_events WHERE logged_at >= TIMESTAMP '2025-05-31 23:00:00' ORDER BY logged_at, log_seq
