SELECT *, NULL::VARCHAR AS cust_c_gender FROM crm_customer
