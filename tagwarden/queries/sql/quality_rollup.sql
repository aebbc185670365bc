SELECT CASE grouping(table_name, column_name, rule_code) WHEN 0 THEN 'rule' WHEN 1 THEN 'column' WHEN 3 THEN 'table'
    ELSE 'all' END AS scope,
    table_name, column_name, rule_code, count(*) AS checks, count(*) FILTER (NOT is_valid) AS failed_checks,
    count(DISTINCT record) AS records, count(DISTINCT record) FILTER (NOT is_valid) AS failing_records
FROM (SELECT *, [table_name, record_id] AS record FROM dq_results WHERE error_message IS NULL)
GROUP BY ROLLUP (table_name, column_name, rule_code)
