WITH failures AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, name) AS failed
    FROM (
        SELECT DISTINCT table_name, validation_id, record_id, column_name || ':' || rule_code AS name
        FROM dq_results WHERE NOT is_valid AND error_message IS NULL
    )
)
SELECT table_name, a.name AS check_a, b.name AS check_b, count(*) AS both_failed, a.failed AS a_failed,
    b.failed AS b_failed,
    count(*) / (a.failed + b.failed - count(*)) AS overlap
FROM failures AS a JOIN failures AS b USING (table_name, validation_id, record_id)
WHERE a.name < b.name GROUP BY table_name, a.name, b.name, a.failed, b.failed
