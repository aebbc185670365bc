-- uses: latest_run
SELECT table_name, column_name, rule_code, record_id, email, phone, full_name, registration_date
FROM dq_results SEMI JOIN latest_run USING (validation_id) JOIN app_customers ON record_id = id::VARCHAR
WHERE table_name = 'APP_CUSTOMERS' AND NOT is_valid AND error_message IS NULL
