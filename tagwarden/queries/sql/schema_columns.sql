-- The columns of the schema CRM and of the signup feed.
SELECT 'CRM' AS object_schema, 'APP_CUSTOMERS' AS table_name, upper(column_name) AS column_name, column_type
FROM (DESCRIBE app_customers)
UNION ALL SELECT 'CRM', 'CRM_CUSTOMER', upper(column_name), column_type FROM (DESCRIBE crm_customer)
UNION ALL SELECT 'LANDING', 'SIGNUPS', upper(column_name), column_type FROM (DESCRIBE signups)
