-- uses: stage_repairs, edited_cells
WITH decisions AS (
    SELECT rule_code, bad_value AS old_value, proposed_value AS bv,
        first(accepted ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS accepted
    FROM repair_reviews WHERE accepted IS NOT NULL GROUP BY 1, 2, 3
)
SELECT stage_repairs.*,
    CASE
        WHEN bv = old_value THEN 'no_match' WHEN value IS DISTINCT FROM old_value THEN 'stale'
        WHEN accepted IS NULL THEN 'pending' WHEN NOT accepted THEN 'rejected' ELSE 'applied'
    END AS outcome,
    if(outcome = 'applied', bv, value) AS final_value
FROM stage_repairs JOIN edited_cells USING (c_customer_sk, column_name)
LEFT JOIN decisions USING (rule_code, old_value, bv)
