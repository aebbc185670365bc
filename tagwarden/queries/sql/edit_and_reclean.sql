-- uses: recleaned_cells
SELECT column_name, rule_code, count(edit_id) AS edited_cells,
    count(*) FILTER (NOT list_contains(allowed, original)) AS violations_before,
    count(*) FILTER (NOT list_contains(allowed, value)) AS violations_after_edits,
    count(*) FILTER (NOT list_contains(allowed, clean_value)) AS violations_left
FROM cleaning_bindings LEFT JOIN recleaned_cells USING (column_name) WHERE kind = 'LOV' GROUP BY column_name, rule_code
