-- The date that `value` spells as yyyy-MM-dd, or null.
CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value NOT LIKE '0000%'
    THEN try_cast(value AS DATE) END
