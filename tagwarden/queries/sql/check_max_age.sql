SELECT id::VARCHAR AS record_id, registration_date AS checked_value, registration_date >= DATE '2024-06-01' AS is_valid
FROM app_customers
