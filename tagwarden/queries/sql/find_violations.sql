SELECT c_customer_sk, 'salutation' AS rule_name, c_salutation AS bad_value
FROM crm_customer WHERE c_salutation NOT IN ('Mr.', 'Dr.', 'Miss', 'Ms.', 'Sir', 'Mrs.')
UNION ALL SELECT c_customer_sk, 'country', c_birth_country FROM crm_customer
WHERE c_birth_country IN ('UNKNOWN', 'N/A', '')
UNION ALL SELECT c_customer_sk, 'birth_year', c_birth_year::VARCHAR FROM crm_customer
WHERE c_birth_year NOT BETWEEN 1900 AND 2025
UNION ALL SELECT c_customer_sk, 'review_date', c_last_review_date::VARCHAR FROM crm_customer
WHERE c_last_review_date > DATE '2025-06-01'
UNION ALL SELECT c_customer_sk, 'email', c_email_address FROM crm_customer WHERE NOT contains(c_email_address, '@')
