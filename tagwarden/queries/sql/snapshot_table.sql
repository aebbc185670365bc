SELECT * FROM crm_customer
