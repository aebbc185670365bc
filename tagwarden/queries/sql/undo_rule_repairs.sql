-- uses: stage_repairs, edited_cells
SELECT <<customer_columns>>
FROM (
    SELECT c_customer_sk, column_name, if(edit_id IS NULL AND rule_code <> 'C006', bv, value) AS value
    FROM edited_cells LEFT JOIN stage_repairs USING (c_customer_sk, column_name)
) GROUP BY c_customer_sk
