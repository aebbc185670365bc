-- uses: item_scores
SELECT column_name, raw_value,
    coalesce(first(item ORDER BY score DESC, place) FILTER (score >= threshold), raw_value) AS best_value,
    max(score) FILTER (score >= threshold) AS best_score,
    coalesce(first(item ORDER BY score, place) FILTER (score >= threshold), raw_value) AS legacy_value
FROM item_scores GROUP BY column_name, raw_value
