-- Every customer cell after the edits, with the `clean_value` that list repair then leaves in it.
-- uses: edited_cells, cleaning_bindings
WITH candidates AS (
    SELECT *, lower(item) AS a, lower(value) AS b
    FROM (
        SELECT column_name, value, value_type, threshold, unnest(allowed) AS item, unnest(range(len(allowed))) AS place
        FROM (SELECT DISTINCT column_name, value FROM edited_cells) JOIN cleaning_bindings USING (column_name)
        WHERE kind = 'LOV' AND NOT list_contains(allowed, value)
    )
), distances AS (
    SELECT *, CASE
        WHEN value_type = 'STRING' THEN 100 - <<similarity>>
        WHEN regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN abs(value::DECIMAL(37, 12) - item::DECIMAL(37, 12))
    END AS distance
    FROM candidates
)
SELECT edited_cells.*, coalesce(best, value) AS clean_value
FROM edited_cells
LEFT JOIN (
    SELECT column_name, value, first(item ORDER BY distance, place) AS best FROM distances
    WHERE if(value_type = 'STRING', 100 - distance >= threshold, distance IS NOT NULL) GROUP BY ALL
) USING (column_name, value)
