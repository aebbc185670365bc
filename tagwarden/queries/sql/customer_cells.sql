-- Every cell of crm_customer as text.
SELECT row_key AS c_customer_sk, upper(name) AS column_name, value
FROM (SELECT c_customer_sk AS row_key, COLUMNS(*)::VARCHAR FROM crm_customer)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key))))
