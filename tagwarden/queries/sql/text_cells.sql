-- The non-null cells of all text columns of the schema CRM and of the signup feed.
-- uses: schema_cells, signup_cells, schema_columns
SELECT object_schema, table_name, column_name, value
FROM (SELECT table_name, column_name, value FROM schema_cells UNION ALL SELECT 'SIGNUPS', column_name, value
    FROM signup_cells)
JOIN schema_columns USING (table_name, column_name)
WHERE column_type = 'VARCHAR' AND value IS NOT NULL
