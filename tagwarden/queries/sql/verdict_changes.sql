WITH verdicts AS (
    SELECT * FROM dq_results WHERE error_message IS NULL
), ranked AS (
    SELECT table_name, column_name, rule_code,
        list(validation_id ORDER BY last_at DESC NULLS LAST, validation_id DESC) AS runs
    FROM (SELECT table_name, column_name, rule_code, validation_id, max(validation_timestamp) AS last_at FROM verdicts
        GROUP BY ALL)
    GROUP BY ALL HAVING count(*) > 1
), weighed AS (
    SELECT *, CASE is_valid WHEN false THEN 4 WHEN true THEN 3 ELSE 2 END AS weight
    FROM verdicts
    JOIN (SELECT * EXCLUDE (runs), runs[2] AS previous_run, runs[1] AS current_run FROM ranked)
        USING (table_name, column_name, rule_code)
)
SELECT table_name, column_name, rule_code, record_id, previous_run, current_run,
    ['absent', 'unknown', 'valid', 'invalid'][max(if(validation_id = previous_run, weight, 1))] AS previous_state,
    ['absent', 'unknown', 'valid', 'invalid'][max(if(validation_id = current_run, weight, 1))] AS current_state
FROM weighed GROUP BY 1, 2, 3, 4, 5, 6 HAVING previous_state <> current_state
