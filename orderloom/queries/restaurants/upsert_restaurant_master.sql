-- uses: build_restaurant_master
WITH earlier AS (
    SELECT source_name, true AS was_stored,
        coalesce(arg_min(golden_name, rule_id), trim(source_name, ' ')) AS previous_golden_name
    FROM (SELECT DISTINCT restaurant_name AS source_name FROM orders_raw WHERE loaded_at < '2026-04-01')
    LEFT JOIN (FROM restaurant_aliases WHERE added_at < '2026-04-01')
        ON lower(trim(alias_name, ' ')) = lower(trim(source_name, ' '))
    GROUP BY source_name
)
SELECT m.source_name, golden_name, previous_golden_name, CASE
    WHEN was_stored IS NULL THEN 'inserted'
    WHEN golden_name IS DISTINCT FROM previous_golden_name THEN 'updated'
    ELSE 'unchanged'
END AS change_kind
FROM build_restaurant_master m LEFT JOIN earlier e ON m.source_name IS NOT DISTINCT FROM e.source_name
