SELECT id::VARCHAR AS record_id, full_name AS checked_value, coalesce(trim(full_name, ' ') <> '', false) AS is_valid
FROM app_customers
