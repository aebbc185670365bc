-- uses: text_cells
SELECT table_name, column_name, row_number() OVER (per_column ORDER BY row_count DESC, value) AS position,
    value AS allowed_value, row_count, sum(row_count) OVER per_column / filled AS coverage
FROM (
    SELECT table_name, column_name, value, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY table_name, column_name) AS filled
    FROM text_cells WHERE object_schema = 'CRM' AND trim(value, ' ') <> '' GROUP BY table_name, column_name, value
)
WHERE 100 * row_count >= 3 * filled
WINDOW per_column AS (PARTITION BY table_name, column_name)
QUALIFY coverage >= 0.75
