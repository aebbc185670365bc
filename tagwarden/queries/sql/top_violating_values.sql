-- uses: stage_repairs
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, old_value) AS position,
    old_value AS bad_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS violation_share,
    nullif(bv, old_value) AS repaired_to
FROM stage_repairs GROUP BY column_name, old_value, bv QUALIFY position <= 20
