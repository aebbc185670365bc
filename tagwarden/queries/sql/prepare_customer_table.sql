-- uses: derive_mapped_column
SELECT crm_customer.*, cust_c_gender, concat_ws('-', digest[1:8], digest[9:12], digest[13:16], digest[17:20],
    digest[21:32]) AS uuid
FROM crm_customer
JOIN (SELECT c_customer_sk, cust_c_gender, sha256(c_customer_sk::VARCHAR) AS digest FROM derive_mapped_column)
    USING (c_customer_sk)
