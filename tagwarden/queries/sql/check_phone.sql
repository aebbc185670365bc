SELECT id::VARCHAR AS record_id, phone AS checked_value, regexp_full_match(phone, '06[0-9]{8}') AS is_valid
FROM app_customers
