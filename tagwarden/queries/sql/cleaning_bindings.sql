-- The cleaning tags of crm_customer with their rules. Expressions that are present are taken to be well formed.
-- uses: current_tags, merge_rule_catalog, schema_columns
SELECT column_name, tag_name, tag_value AS rule_code, definition AS rule_expression, threshold, allowed, value_type,
    column_type IS NOT NULL AND CASE
        WHEN (tag_name, rules.kind) IN (('TRANSFORM', 'TRANSFORM'), ('RULE', 'PAT')) THEN definition IS NOT NULL
        WHEN tag_name = 'RULE' AND allowed IS NOT NULL AND rule_operator = 'IN' THEN CASE value_type
            WHEN 'STRING' THEN threshold IS NOT NULL
            WHEN 'NUMBER' THEN list_bool_and([regexp_full_match(item,
                ' *[+-]?[0-9]+(\.[0-9]+)? *') FOR item IN allowed])
        END
    END AS usable,
    CASE WHEN usable THEN 'usable' WHEN rules.status = 'active' THEN 'invalid' ELSE coalesce(rules.status, 'missing')
        END AS status,
    CASE WHEN usable THEN rules.kind END AS kind
FROM current_tags
LEFT JOIN (SELECT column_name, column_type FROM schema_columns WHERE table_name = 'CRM_CUSTOMER') USING (column_name)
LEFT JOIN merge_rule_catalog AS rules ON source = 'clean_rules' AND rules.rule_code = tag_value
LEFT JOIN (SELECT DISTINCT rule_code, value_type, rule_operator FROM clean_rules WHERE active) AS details
    ON details.rule_code = tag_value AND rules.status = 'active'
WHERE object_schema = 'CRM' AND object_name = 'CRM_CUSTOMER' AND tag_schema = 'DATA_QUALITY' AND tag_level = 'COLUMN'
    AND tag_name IN ('RULE', 'TRANSFORM')
