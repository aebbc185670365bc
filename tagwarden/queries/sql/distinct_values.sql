SELECT DISTINCT c_salutation FROM crm_customer
