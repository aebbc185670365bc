SELECT * FROM debug_log WHERE (procedure_name = 'VALIDATE_DATA_QUALITY'
    AND logged_at < TIMESTAMP '2025-05-25') IS NOT TRUE
