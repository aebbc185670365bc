SELECT * EXCLUDE (hit) REPLACE (
    if(hit, NULL, c_birth_day) AS c_birth_day, if(hit, NULL, c_birth_month) AS c_birth_month,
    if(hit, NULL, c_birth_year) AS c_birth_year, if(hit, DATE '2025-06-01', c_last_review_date) AS c_last_review_date)
FROM (SELECT *, c_birth_month NOT BETWEEN 1 AND 12 OR c_birth_year NOT BETWEEN 1900 AND 2025 AS hit FROM crm_customer)
