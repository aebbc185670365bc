-- The distinct texts of each column that has a list rule, with the rule.
-- uses: cleaning_bindings, customer_cells
SELECT column_name, rule_code, value_type, threshold, allowed, raw_value, row_count,
    NOT list_contains(allowed, raw_value) AS unlisted
FROM (SELECT column_name, value AS raw_value, count(*) AS row_count FROM customer_cells WHERE value IS NOT NULL
    GROUP BY ALL)
JOIN cleaning_bindings USING (column_name)
WHERE kind = 'LOV'
