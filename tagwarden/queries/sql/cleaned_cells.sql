-- Every customer cell as it was (`original`), after list repair (`repaired`) and after transformation (`value`).
-- uses: stage_repairs
WITH repaired AS (
    SELECT c_customer_sk, column_name, cells.value AS original, coalesce(bv, cells.value) AS value
    FROM customer_cells AS cells LEFT JOIN stage_repairs USING (c_customer_sk, column_name)
), transformed AS (
    SELECT c_customer_sk, column_name, original, value AS repaired, <<transformed>> AS value
    FROM repaired LEFT JOIN (SELECT * FROM cleaning_bindings WHERE kind = 'TRANSFORM') USING (column_name)
)
SELECT transformed.*, <<fails_pattern>> AS failed
FROM transformed LEFT JOIN (SELECT * FROM cleaning_bindings WHERE kind = 'PAT') USING (column_name)
