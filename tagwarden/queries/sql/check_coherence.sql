WITH births AS (
    SELECT *, try_cast(format('{}-{}-{}', c_birth_year, c_birth_month, c_birth_day) AS DATE) AS born FROM crm_customer
    WHERE c_birth_day BETWEEN 1 AND 31 AND c_birth_month BETWEEN 1 AND 12 AND c_birth_year BETWEEN 1900 AND 9999
)
SELECT c_customer_sk, 'gender' AS problem FROM crm_customer
WHERE c_gender = 'M' AND c_salutation IN ('Ms.', 'Miss', 'Mrs', 'Mrs.') OR c_gender = 'F'
    AND c_salutation IN ('Mr.', 'Sir')
UNION ALL SELECT c_customer_sk, 'birth_date' FROM births WHERE born IS NULL
UNION ALL SELECT c_customer_sk, 'reviewed_before_birth' FROM births WHERE born > c_last_review_date
