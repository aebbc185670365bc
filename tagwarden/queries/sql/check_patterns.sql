-- uses: cleaning_bindings, customer_cells
SELECT 'CRM_CUSTOMER' AS table_name, column_name, rule_code, count(value) AS nb_rows_checked,
    count(*) FILTER (<<fails_pattern>>) AS nb_rows_failed
FROM cleaning_bindings LEFT JOIN customer_cells USING (column_name) WHERE kind = 'PAT' GROUP BY column_name, rule_code
