WITH people AS (
    SELECT *, lower(trim(c_first_name, ' ') || ' ' || trim(c_last_name, ' ')) AS name FROM crm_customer
    WHERE trim(c_first_name, ' ') <> '' AND trim(c_last_name, ' ') <> ''
), pairs AS (
    SELECT one.c_customer_sk AS left_sk, other.c_customer_sk AS right_sk, one.name AS a, other.name AS b
    FROM people AS one JOIN people AS other USING (c_birth_day, c_birth_month, c_birth_year, c_birth_country)
    WHERE one.c_customer_sk < other.c_customer_sk
)
SELECT * FROM (SELECT left_sk, right_sk, <<similarity>> AS score FROM pairs) WHERE score >= 90
