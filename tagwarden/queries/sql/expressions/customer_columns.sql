-- One customer's cells (`column_name`, `value`) put back together as a row.
c_customer_sk,
max(value) FILTER (column_name = 'C_CUSTOMER_ID') AS c_customer_id,
max(value) FILTER (column_name = 'C_SALUTATION') AS c_salutation,
max(value) FILTER (column_name = 'C_FIRST_NAME') AS c_first_name,
max(value) FILTER (column_name = 'C_LAST_NAME') AS c_last_name,
max(value) FILTER (column_name = 'C_GENDER') AS c_gender,
max(value) FILTER (column_name = 'C_PREFERRED_CUST_FLAG') AS c_preferred_cust_flag,
(max(value) FILTER (column_name = 'C_BIRTH_DAY'))::BIGINT AS c_birth_day,
(max(value) FILTER (column_name = 'C_BIRTH_MONTH'))::BIGINT AS c_birth_month,
(max(value) FILTER (column_name = 'C_BIRTH_YEAR'))::BIGINT AS c_birth_year,
max(value) FILTER (column_name = 'C_BIRTH_COUNTRY') AS c_birth_country,
max(value) FILTER (column_name = 'C_EMAIL_ADDRESS') AS c_email_address,
max(value) FILTER (column_name = 'C_SSN') AS c_ssn,
max(value) FILTER (column_name = 'C_PAYMENT_DAYS') AS c_payment_days,
(max(value) FILTER (column_name = 'C_LAST_REVIEW_DATE'))::DATE AS c_last_review_date
