-- uses: match_strings, match_numbers
SELECT <<customer_columns>>
FROM (
    SELECT c_customer_sk, column_name, if(unlisted, legacy_value, raw_value) AS value
    FROM (SELECT c_customer_sk, column_name, value AS raw_value FROM customer_cells)
    LEFT JOIN observed_values USING (column_name, raw_value)
    LEFT JOIN (SELECT * FROM match_strings UNION ALL BY NAME SELECT * FROM match_numbers) USING (column_name, raw_value)
)
GROUP BY c_customer_sk
