-- Every cell of the schema CRM as text.
-- uses: customer_cells
SELECT 'CRM_CUSTOMER' AS table_name, c_customer_sk::VARCHAR AS record_id, column_name, value FROM customer_cells
UNION ALL
SELECT 'APP_CUSTOMERS', row_key::VARCHAR, upper(name), value
FROM (SELECT id AS row_key, COLUMNS(*)::VARCHAR FROM app_customers)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key))))
