SELECT arg_min(c_customer_sk, place) AS c_customer_sk, customer_key, count(*) AS merged_rows,
    arg_min(c_salutation, place) FILTER (trim(c_salutation, ' ') <> '') AS c_salutation,
    arg_min(c_first_name, place) FILTER (trim(c_first_name, ' ') <> '') AS c_first_name,
    arg_min(c_last_name, place) FILTER (trim(c_last_name, ' ') <> '') AS c_last_name,
    arg_min(c_birth_country, place) FILTER (trim(c_birth_country, ' ') <> '') AS c_birth_country,
    arg_min(c_email_address, place) FILTER (trim(c_email_address, ' ') <> '') AS c_email_address,
    arg_min(c_ssn, place) FILTER (trim(c_ssn, ' ') <> '') AS c_ssn,
    first(c_last_review_date ORDER BY place) AS c_last_review_date
FROM (
    SELECT *, nullif(upper(trim(c_customer_id, ' ')), '') AS customer_key,
        row_number() OVER (ORDER BY c_last_review_date DESC NULLS LAST, c_customer_sk) AS place
    FROM crm_customer
)
GROUP BY customer_key, if(customer_key IS NULL, place, 0)
