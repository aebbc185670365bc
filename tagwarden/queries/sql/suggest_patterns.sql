-- uses: text_cells
SELECT table_name, column_name, row_number() OVER (per_column ORDER BY count(*) DESC, shape) AS position,
    shape, count(*) AS row_count, count(*) / sum(count(*)) OVER per_column AS cell_share
FROM (
    SELECT *, value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]+', 'A', 'g').regexp_replace('[a-z]+', 'a',
        'g') AS shape
    FROM text_cells WHERE object_schema = 'CRM'
)
GROUP BY table_name, column_name, shape
WINDOW per_column AS (PARTITION BY table_name, column_name)
QUALIFY position <= 5
