-- The dated events of validation calls.
SELECT * EXCLUDE (procedure_name) FROM debug_log
WHERE logged_at IS NOT NULL AND procedure_name = 'VALIDATE_DATA_QUALITY'
