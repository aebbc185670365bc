-- Every observed text scored against every item of its list.
-- uses: observed_values
SELECT * EXCLUDE (a, b), <<similarity>> AS score
FROM (
    SELECT *, lower(item) AS a, lower(raw_value) AS b
    FROM (SELECT * EXCLUDE (allowed), unnest(allowed) AS item, unnest(range(len(allowed))) AS place
        FROM observed_values WHERE value_type = 'STRING')
)
