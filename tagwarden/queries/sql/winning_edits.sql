-- The edit that decides each edited cell; `value` is its content as the cell would hold it.
SELECT c_customer_sk, column_name, edit_id, new_value,
    if(column_name = 'C_BIRTH_MONTH', try_cast(new_value AS BIGINT)::VARCHAR, new_value) AS value
FROM (SELECT * REPLACE (upper(column_name) AS column_name) FROM crm_edits) SEMI JOIN crm_customer USING (c_customer_sk)
WHERE column_name IN ('C_SALUTATION', 'C_LAST_NAME', 'C_GENDER', 'C_BIRTH_COUNTRY', 'C_EMAIL_ADDRESS', 'C_PAYMENT_DAYS')
    OR column_name = 'C_BIRTH_MONTH' AND coalesce(regexp_full_match(new_value, '-?[0-9]{1,18}'), true)
QUALIFY row_number() OVER (PARTITION BY c_customer_sk, column_name ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
