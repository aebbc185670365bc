-- The verdict of the check `function_name` on the text `value`.
CASE function_name
    WHEN 'CHECK_NOT_BLANK' THEN coalesce(trim(value, ' ') <> '', false)
    WHEN 'CHECK_EMAIL_FORMAT' THEN <<usual_email>>
    WHEN 'CHECK_EMAIL_STRICT' THEN <<strict_email>>
    WHEN 'CHECK_PHONE' THEN regexp_full_match(value, '06[0-9]{8}')
    WHEN 'CHECK_MAX_AGE' THEN <<exact_date>> >= DATE '2024-06-01'
END
