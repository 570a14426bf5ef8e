-- uses: winning_rules
WITH traffic AS (
    SELECT lower(trim(restaurant_name, ' ')) AS match_key, count(DISTINCT restaurant_name) AS names, count(*) AS hits
    FROM orders_raw GROUP BY match_key
)
SELECT a.rule_id, w.match_key, w.rule_id AS winning_rule_id, CASE
    WHEN a.rule_id = w.rule_id THEN if(hits > 0, 'active', 'unused')
    ELSE if(a.golden_name = w.golden_name, 'redundant', 'contradicting')
END AS status, coalesce(names, 0) AS spellings, coalesce(hits, 0) AS loads
FROM restaurant_aliases a
JOIN winning_rules w ON w.match_key = lower(trim(alias_name, ' '))
LEFT JOIN traffic t ON t.match_key = w.match_key
