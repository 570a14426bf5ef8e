-- uses: cluster_golden_names, priced_loads, winning_rules
SELECT alias_name, proposed_name AS golden_name, rule_id AS replaces_rule_id, count(*) AS loads
FROM (
    SELECT lower(trim(restaurant_name, ' ')) AS alias_name, proposed_name
    FROM priced_loads JOIN cluster_golden_names USING (golden_name) WHERE golden_name <> proposed_name
)
LEFT JOIN winning_rules ON match_key = alias_name
GROUP BY alias_name, proposed_name, rule_id
