SELECT id::VARCHAR AS record_id, value AS checked_value, <<usual_email>> AS is_valid
FROM (SELECT id, email AS value FROM app_customers)
