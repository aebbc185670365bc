-- `value` after the transformation `rule_expression`, if there is one. SQL cannot run an expression
-- held in a table, so those of the customer database are spelled out.
CASE coalesce(rule_expression, 'value')
    WHEN 'value' THEN value
    WHEN 'lower(trim(value))' THEN lower(trim(value, ' '))
    WHEN 'nullif(trim(value), '''')' THEN nullif(trim(value, ' '), '')
    WHEN 'nullif(upper(trim(value)), '''')' THEN nullif(upper(trim(value, ' ')), '')
    ELSE error('unexpected transformation ' || rule_expression)
END
