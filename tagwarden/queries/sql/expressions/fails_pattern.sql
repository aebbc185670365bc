-- Whether `value` fails the pattern rule `rule_expression`.
NOT CASE WHEN rule_expression = 'email' THEN <<strict_email>> ELSE regexp_full_match(value, rule_expression) END
