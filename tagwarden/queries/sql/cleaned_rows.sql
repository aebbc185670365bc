-- Every cleaned customer before duplicate removal, with the key of the row that survives for it.
-- uses: cleaned_cells
SELECT *, if(c_customer_id IS NULL, c_customer_sk,
    first(c_customer_sk) OVER (PARTITION BY c_customer_id ORDER BY c_last_review_date DESC NULLS LAST, c_customer_sk))
        AS survivor_sk
FROM (
    SELECT <<customer_columns>>,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (value IS DISTINCT FROM original), '')
            AS changed_columns,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (failed), '') AS failed_columns
    FROM cleaned_cells GROUP BY c_customer_sk
)
