-- Whether `value` is a well-formed ASCII address.
(length(value) <= 254
    AND len(string_split(value, '@')) = 2
    AND length(split_part(value, '@', 1)) <= 64
    AND list_bool_and([regexp_full_match(piece, '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+')
        FOR piece IN string_split(split_part(value, '@', 1), '.')])
    AND contains(split_part(value, '@', 2), '.')
    AND list_bool_and([regexp_full_match(piece, '[A-Za-z0-9-]{1,63}') AND piece NOT LIKE '-%' AND piece NOT LIKE '%-'
        FOR piece IN string_split(split_part(value, '@', 2), '.')])
    AND regexp_full_match(value[-1], '[A-Za-z]')
    OR CASE WHEN value IS NOT NULL THEN false END)
