-- uses: cleaning_bindings
SELECT column_name, tag_name, rule_code, status, kind FROM cleaning_bindings
