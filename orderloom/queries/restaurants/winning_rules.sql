SELECT lower(trim(alias_name, ' ')) AS match_key, min(rule_id) AS rule_id, arg_min(golden_name, rule_id) AS golden_name
FROM restaurant_aliases GROUP BY match_key
