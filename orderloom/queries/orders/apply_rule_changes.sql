-- uses: merge_new_loads, ranked_loads
WITH old_rules AS (
    SELECT lower(trim(alias_name, ' ')) AS match_key, arg_min(golden_name, rule_id) AS old_name
    FROM restaurant_aliases WHERE added_at < '2026-04-01' GROUP BY 1
)
SELECT m.*, coalesce(old_name, trim(r.restaurant_name, ' ')) AS old_restaurant,
    coalesce(m.delivery_minutes > 40, false)::INTEGER AS old_is_late,
    if(m.order_date > '2026-04-30', NULL, coalesce(gap_days <= 14, false)::INTEGER) AS old_label
FROM merge_new_loads m
JOIN sequenced_orders s ON s.source_id = m.source_id
JOIN ranked_loads r ON r.order_id = m.source_id AND r.precedence = 1 AND r.restaurant_name IS NOT NULL
LEFT JOIN old_rules ON old_rules.match_key = lower(trim(r.restaurant_name, ' '))
