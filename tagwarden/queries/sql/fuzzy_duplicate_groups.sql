-- uses: fuzzy_duplicate_pairs
WITH RECURSIVE links AS (
    SELECT left_sk AS one, right_sk AS other FROM fuzzy_duplicate_pairs
    UNION ALL SELECT right_sk, left_sk FROM fuzzy_duplicate_pairs
), reached(c_customer_sk, origin) AS (
    SELECT c_customer_sk, c_customer_sk FROM crm_customer
    UNION SELECT other, origin FROM reached JOIN links ON one = c_customer_sk
)
SELECT c_customer_sk, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY c_customer_sk
