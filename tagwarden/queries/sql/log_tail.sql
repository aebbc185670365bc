-- uses: append_rows
SELECT source, row_number() OVER (PARTITION BY source ORDER BY logged_at DESC NULLS LAST, seq DESC) AS position,
    seq, procedure_name, step_name, message, logged_at
FROM append_rows QUALIFY position <= if(source = 'debug_log', 100, 20)
