-- uses: validate_schema
SELECT * FROM validate_schema WHERE table_name = 'APP_CUSTOMERS'
