SELECT validation_id, count(*) AS total_checks, max(validation_timestamp) AS last_validated_at
FROM dq_results GROUP BY validation_id ORDER BY last_validated_at DESC NULLS LAST, validation_id DESC LIMIT 1
