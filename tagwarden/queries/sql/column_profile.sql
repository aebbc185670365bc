-- uses: schema_cells, schema_columns
SELECT table_name, column_name, coalesce(sum(cells), 0)::BIGINT AS row_count,
    coalesce(sum(cells) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(cells) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count, min(length(value)) AS min_length, max(length(value)) AS max_length,
    first(value ORDER BY cells DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (value IS NOT NULL), 0) AS top_count
FROM schema_columns
LEFT JOIN (
    SELECT table_name, column_name, value, count(*) AS cells FROM schema_cells GROUP BY ALL
) USING (table_name, column_name)
WHERE object_schema = 'CRM' GROUP BY table_name, column_name
