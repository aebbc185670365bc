-- uses: observed_values
SELECT column_name, raw_value,
    coalesce(first(item ORDER BY abs(item::DECIMAL(37, 12) - amount), place) FILTER (amount IS NOT NULL), raw_value)
        AS best_value,
    coalesce(first(item ORDER BY item::DECIMAL(37, 12) DESC, place) FILTER (amount IS NOT NULL), raw_value)
        AS legacy_value
FROM (
    SELECT column_name, raw_value, unnest(allowed) AS item, unnest(range(len(allowed))) AS place,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN raw_value::DECIMAL(37, 12) END
            AS amount
    FROM observed_values WHERE value_type = 'NUMBER'
)
GROUP BY column_name, raw_value
