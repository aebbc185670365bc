-- uses: cleaned_rows, cleaning_report
SELECT 'lov' AS stage, table_name, column_name, nb_rows_cleaned, nb_rows_changed FROM cleaning_report
UNION ALL
SELECT 'transform', 'CRM_CUSTOMER', column_name, count(*) FILTER (value IS DISTINCT FROM repaired) AS changed, changed
FROM cleaning_bindings LEFT JOIN cleaned_cells USING (column_name) WHERE kind = 'TRANSFORM' GROUP BY column_name
UNION ALL
SELECT 'pattern', 'CRM_CUSTOMER', column_name, count(*) FILTER (failed), 0
FROM cleaning_bindings LEFT JOIN cleaned_cells USING (column_name) WHERE kind = 'PAT' GROUP BY column_name
UNION ALL
SELECT 'deduplicate', 'CRM_CUSTOMER', 'C_CUSTOMER_ID', count(*), count(*) FROM cleaned_rows
WHERE survivor_sk <> c_customer_sk
