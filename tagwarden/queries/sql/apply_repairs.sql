-- uses: edited_cells
SELECT <<customer_columns>>
FROM edited_cells GROUP BY c_customer_sk
