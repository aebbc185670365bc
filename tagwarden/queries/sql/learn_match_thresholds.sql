WITH scored AS MATERIALIZED (
    SELECT rule_code, accepted, <<similarity>> AS score
    FROM (SELECT *, lower(bad_value) AS a, lower(proposed_value) AS b FROM repair_reviews)
    WHERE rule_code IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND accepted IS NOT NULL
)
SELECT rule_code, threshold, count(*) AS reviews,
    count(*) FILTER (score >= threshold AND NOT accepted) AS wrong_repairs,
    count(*) FILTER (score < threshold AND accepted) AS missed_repairs
FROM (SELECT *, unnest(range(102)) AS threshold FROM scored)
GROUP BY rule_code, threshold
QUALIFY row_number() OVER (PARTITION BY rule_code ORDER BY wrong_repairs + missed_repairs, threshold DESC) = 1
