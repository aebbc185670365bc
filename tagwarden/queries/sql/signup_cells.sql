-- Every cell of the signup feed as text.
SELECT request AS request_id, submitted AS submitted_at, upper(name) AS column_name, value
FROM (SELECT request_id AS request, submitted_at AS submitted, COLUMNS(*)::VARCHAR FROM signups)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (request, submitted))))
