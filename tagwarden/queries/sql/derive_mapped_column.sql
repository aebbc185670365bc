SELECT c_customer_sk, c_salutation,
    CASE WHEN c_salutation IN ('Ms.', 'Miss', 'Mrs') THEN 'F' WHEN c_salutation IN ('Mr.', 'Sir') THEN 'M' END
        AS cust_c_gender
FROM crm_customer
