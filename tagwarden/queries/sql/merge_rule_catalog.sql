WITH definitions AS (
    SELECT 'dq_rules' AS source, rule_code, active, 'FUNCTION' AS kind, upper(function_name) AS definition,
        NULL::BIGINT AS threshold, NULL AS value_type, NULL AS rule_operator
    FROM dq_rules
    UNION ALL
    SELECT 'clean_rules', rule_code, active, attribute_type, rule_expression, threshold, value_type, rule_operator
    FROM clean_rules WHERE rule_code IS NOT NULL
), in_force AS (
    SELECT *, count(*) OVER (PARTITION BY source, rule_code) AS rivals
    FROM (SELECT DISTINCT * FROM definitions WHERE active)
)
SELECT source, rule_code, source_rows,
    CASE WHEN rivals = 1 THEN 'active' WHEN any_active THEN 'conflict' ELSE 'inactive' END AS status,
    kind, definition, threshold,
    CASE WHEN kind = 'LOV' AND regexp_full_match(regexp_replace(definition, '''([^'']|'''')*''', '''', 'g'),
        '\s*\(\s*''(\s*,\s*'')*\s*\)\s*')
        THEN [replace(item[2:-2], '''''', '''') FOR item IN regexp_extract_all(definition, '''([^'']|'''')*''')]
    END AS allowed
FROM (SELECT source, rule_code, count(*) AS source_rows, bool_or(active) AS any_active FROM definitions GROUP BY ALL)
LEFT JOIN (SELECT * FROM in_force WHERE rivals = 1) USING (source, rule_code)
