-- uses: item_scores
WITH thresholds AS (
    SELECT column_name, unnest(range(50, 101, 5)) AS tried FROM cleaning_bindings
    WHERE kind = 'LOV' AND value_type = 'STRING'
), reached AS (
    SELECT column_name, tried, raw_value, coalesce(row_count, 0) AS cells,
        count(DISTINCT item) FILTER (score >= tried) AS items
    FROM thresholds LEFT JOIN (SELECT * FROM item_scores WHERE unlisted) USING (column_name) GROUP BY ALL
)
SELECT column_name, tried AS threshold, sum(cells)::BIGINT AS violations,
    sum(if(items >= 1, cells, 0))::BIGINT AS repaired_rows, sum(if(items >= 2, cells, 0))::BIGINT AS ambiguous_rows
FROM reached GROUP BY ALL
