-- Every customer cell as text after the edits.
-- uses: customer_cells, winning_edits
SELECT c_customer_sk, column_name, cells.value AS original, if(edit_id IS NULL, cells.value, edits.value) AS value,
    edit_id, new_value
FROM customer_cells AS cells LEFT JOIN winning_edits AS edits USING (c_customer_sk, column_name)
