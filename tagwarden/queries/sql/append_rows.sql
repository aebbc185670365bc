SELECT 'debug_log' AS source, log_seq AS seq, procedure_name, step_name, message, log_level, session_id, logged_at
FROM debug_log
UNION ALL
SELECT 'process_logging', id, process_name, step_name, log_value, 'INFO', NULL, creation_time FROM process_logging
