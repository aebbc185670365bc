SELECT procedure_name, step_name, log_level,
    regexp_replace(string_split(message, chr(10))[1], '[0-9]+', '#', 'g') AS template,
    count(*) AS events, count(DISTINCT session_id) AS sessions, min(logged_at) AS first_at, max(logged_at) AS last_at,
    min(log_seq) AS example_seq
FROM debug_log WHERE log_level IN ('WARNING', 'ERROR') GROUP BY ALL
