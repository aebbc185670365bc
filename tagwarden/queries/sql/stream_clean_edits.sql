-- uses: recleaned_cells
SELECT c_customer_sk, column_name, edit_id, new_value, clean_value FROM recleaned_cells WHERE edit_id IS NOT NULL
