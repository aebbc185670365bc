-- uses: clean_table
SELECT c_customer_sk, column_name, 'changed' AS action, original AS old_value, value AS new_value,
    NULL::BIGINT AS survivor_sk
FROM cleaned_cells SEMI JOIN clean_table USING (c_customer_sk) WHERE value IS DISTINCT FROM original
UNION ALL
SELECT c_customer_sk, '*', 'removed', NULL, NULL, survivor_sk FROM cleaned_rows WHERE survivor_sk <> c_customer_sk
