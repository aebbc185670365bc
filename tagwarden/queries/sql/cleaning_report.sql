-- uses: stage_repairs
SELECT 'CRM_CUSTOMER' AS table_name, column_name, rule_code, count(old_value) AS nb_rows_cleaned,
    count(*) FILTER (bv <> old_value) AS nb_rows_changed
FROM cleaning_bindings LEFT JOIN stage_repairs USING (column_name, rule_code) WHERE kind = 'LOV'
GROUP BY column_name, rule_code
