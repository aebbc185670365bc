-- uses: validate_table
SELECT app_customers.*, coalesce(failed, 0) AS failed_checks, coalesce(undecided, 0) AS unknown_checks,
    coalesce(listed, '') AS reasons, CASE WHEN failed > 0 THEN 'quarantine' ELSE 'passed' END AS destination
FROM app_customers
LEFT JOIN (
    SELECT record_id, count(*) FILTER (NOT is_valid) AS failed, count(*) FILTER (is_valid IS NULL) AS undecided,
        string_agg(column_name || ':' || rule_code, ',' ORDER BY column_name || ':' || rule_code) FILTER (NOT is_valid)
            AS listed
    FROM validate_table GROUP BY record_id
) ON record_id = id::VARCHAR
