SELECT * FROM crm_customer WHERE c_salutation = 'Dr.' ORDER BY c_customer_sk
