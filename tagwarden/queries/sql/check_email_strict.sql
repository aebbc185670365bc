SELECT c_customer_sk::VARCHAR AS record_id, value AS checked_value, <<strict_email>> AS is_valid
FROM (SELECT c_customer_sk, c_email_address AS value FROM crm_customer)
