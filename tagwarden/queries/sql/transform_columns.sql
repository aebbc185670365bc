-- uses: cleaning_bindings, customer_cells
SELECT <<customer_columns>>
FROM (
    SELECT c_customer_sk, column_name, <<transformed>> AS value
    FROM customer_cells LEFT JOIN (SELECT * FROM cleaning_bindings WHERE kind = 'TRANSFORM') USING (column_name)
)
GROUP BY c_customer_sk
