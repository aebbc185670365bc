-- uses: cleaned_cells
SELECT <<customer_columns>>
FROM (SELECT c_customer_sk, column_name, repaired AS value FROM cleaned_cells) GROUP BY c_customer_sk
