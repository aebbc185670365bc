WITH requests AS (
    SELECT *, <<exact_date>> AS registered
    FROM (SELECT *, registration_date AS value FROM signups)
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY submitted_at DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
            registration_date DESC NULLS LAST, full_name DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT * FROM app_customers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM app_customers) + row_number() OVER (ORDER BY request_id), email, phone,
    registered, full_name, status
FROM requests WHERE value IS NULL OR registered IS NOT NULL
