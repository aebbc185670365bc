SELECT * FROM crm_customer
QUALIFY c_customer_id IS NULL
    OR row_number() OVER (PARTITION BY c_customer_id ORDER BY c_last_review_date DESC NULLS LAST, c_customer_sk) = 1
