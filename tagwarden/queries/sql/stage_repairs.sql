-- uses: match_strings, match_numbers
SELECT c_customer_sk, column_name, rule_code, raw_value AS old_value, best_value AS bv
FROM (SELECT *, value AS raw_value FROM customer_cells)
JOIN observed_values USING (column_name, raw_value)
JOIN (SELECT * FROM match_strings UNION ALL BY NAME SELECT * FROM match_numbers) USING (column_name, raw_value)
WHERE unlisted
